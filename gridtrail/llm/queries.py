"""The operators of this package applied to the tables of a data folder.

Each function takes a Spark session and a folder that holds
``documents.parquet`` and ``embeddings.parquet``, and runs with the parameters
used in production.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrail.llm import byte_bpe, fill_in_middle, fingerprint_groups, jaccard_join, language_model, license_scan, packing, quality_rules, substring_dedup, token_alignment, token_counts, topk_search, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 4096."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"), max_tokens=4096)


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the corpus, a fifth of it held out."""
    return language_model.language_model_scores(_table(spark, data_dir, "documents"), folds=5, held_out_fold=1)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: documents linked by a shingle similarity of 0.8 or more."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"), size=5, percent=80)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, from set phrases and licence templates."""
    return license_scan.license_labels(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 20 words that occur earlier are removed."""
    return substring_dedup.deduplicated_digests(_table(spark, data_dir, "documents"), window=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and compression figures of every document, and whether it is kept."""
    return quality_rules.quality_report(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences of 4096 tokens."""
    pieces = packing.document_pieces(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packing.pack_pieces(pieces, capacity=4096)


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of what they decode to."""
    return byte_bpe.byte_bpe_digests(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every 50th vector, by inner product of whole-number components."""
    return topk_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled documents outside the held-out third."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"), folds=3, held_out_fold=1)
    return toxicity.toxicity_scores(docs, model, threshold=0.7, folds=3, held_out_fold=1)


def documents_with_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged so that a model learns to fill in the middle, with digests of the result."""
    return fill_in_middle.rearranged_digests(_table(spark, data_dir, "documents"), seed=7, percent=100, suffix_first=50)


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: documents linked by fingerprints that differ in two bits or fewer."""
    return fingerprint_groups.fingerprint_groups(_table(spark, data_dir, "documents"), size=3, differ=2, seed=42)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, weighed by how often they do in all."""
    return token_alignment.token_alignment(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
