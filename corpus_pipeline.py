"""Prepare a training corpus from raw documents, stage by stage.

Texts that fail the quality rules go first, then toxic ones.  Of each group of
near copies one document stays.  Passages that still repeat are cut out, and
what is left is packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridtrail.llm import jaccard_join, packing, quality_rules, substring_dedup, toxicity
from gridtrail.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or do not compress like prose."""
    return quality_rules.keep_good_texts(docs)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that a model of the labelled documents finds toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.without_toxic_texts(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 20 words or more that an earlier document holds."""
    return substring_dedup.without_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' token ids into sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(packing.document_pieces(docs, tokenizer, with_ids=True), "pieces-with-ids")
    return packing.with_token_ids(packing.pack_pieces(pieces.drop("ids")), pieces)


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
