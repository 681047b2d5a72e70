"""Standard chains of operators shared by the queries and jobs.

Two corpora feed the library: raw trip exports (polylines to cells) and
cell sentences (already-indexed trips).  These helpers build the usual
intermediate DataFrames lazily; nothing here triggers a job except where
an exact count or a small bounded list is needed to set a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grid import Grid, points_to_tokens
from ..functions.polyline import barrier
from ..operators import context_model, long_context, sampling, trips, vocab
from .workspace import materialize

#: Default cut of training examples (ids per trip).
TRAIN_MAX_LEN = 128
#: Default cut of evaluation trips (tokens per trip).
EVAL_MAX_LEN = 500


def indexed_all(raw: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Every raw row with parse columns and ``cells`` (null when invalid)."""
    parsed = trips.with_parsed(raw)
    return barrier(parsed.withColumn("cells", F.when(F.col("status") != "invalid", points_to_tokens(F.col("points"), grid))), ["cells"])


def cell_vocabulary(cells: DataFrame) -> DataFrame:
    """Vocabulary over the cells of indexed trips (reserved counts null)."""
    counts = cells.select(F.explode("cells").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    # The counts (one row per distinct cell) feed three branches of the ranking; compute them once.
    return vocab.build_vocabulary(materialize(counts))


def sentence_vocabulary(tokens: DataFrame) -> DataFrame:
    """Vocabulary over normalised sentences; reserved rows carry literal counts."""
    return vocab.build_vocabulary(materialize(vocab.token_counts(tokens)), reserved_counts=True)


@dataclass
class SentenceCorpus:
    """The lazily built pieces of training and evaluation over token arrays."""

    tokens: DataFrame  # trip_id, tokens
    vocab: DataFrame  # token, token_id, n
    splits: DataFrame  # trip_id, split
    unique_keys: bool = False  # True when trip_id never repeats in tokens

    def with_split(self) -> DataFrame:
        return sampling.join_splits(self.tokens, self.splits)

    def split_tokens(self, name: str) -> DataFrame:
        return self.with_split().where(F.col("split") == name).select("trip_id", "tokens")

    def encoded(self) -> DataFrame:
        return vocab.encode_tokens(self.tokens, self.vocab, unique_keys=self.unique_keys)

    def training_examples(self, max_len: int = TRAIN_MAX_LEN) -> DataFrame:
        rows = self.with_split().where(F.col("split").isin("train", "eval"))
        enc = vocab.encode_tokens(rows.select("trip_id", F.slice("tokens", 1, max_len).alias("tokens")), self.vocab, unique_keys=self.unique_keys)
        splits = rows.select("trip_id", "split").distinct()
        return enc.join(splits, "trip_id").select("trip_id", "split", "input_ids")

    def fit(self, max_gap: int = 1, max_len: int = TRAIN_MAX_LEN) -> DataFrame:
        """The fitted count table, checkpointed: prediction reads it once per back-off level."""
        train = self.split_tokens("train").select(F.slice("tokens", 1, max_len).alias("tokens"))
        return materialize(context_model.fit_on_tokens(train, self.vocab, max_gap))

    def fit_long_contexts(self, max_len: int = TRAIN_MAX_LEN) -> DataFrame:
        """Counts of the same training trips for contexts of varying length."""
        return materialize(long_context.fit_long_contexts(self.split_tokens("train").select(F.slice("tokens", 1, max_len).alias("tokens"))))

    def masks(self, split: str = "test", seed: int = 0, max_len: int = EVAL_MAX_LEN) -> DataFrame:
        return sampling.mask_one_cell(self.split_tokens(split), seed, max_len)


def sentence_corpus(tokens: DataFrame, vocabulary: DataFrame | None = None, seed: int = 42, unique_keys: bool = False) -> SentenceCorpus:
    """Vocabulary (built before any split unless given) and seeded split of token arrays."""
    # Fitting, masking and naming all look tokens up, so the vocabulary is ranked once.
    v = materialize(vocabulary if vocabulary is not None else sentence_vocabulary(tokens))
    return SentenceCorpus(tokens, v, sampling.split_trips(tokens, seed), unique_keys)


def encoded_masks(masks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Masks with ``left_id``, ``right_id`` and ``label_id`` looked up in the vocabulary."""
    m = sampling.mask_neighbours(masks)
    m = vocab.lookup_ids(m, vocabulary, "left_token", "left_id")
    m = vocab.lookup_ids(m, vocabulary, "right_token", "right_id")
    return vocab.lookup_ids(m, vocabulary, "label", "label_id")


def prediction_pairs(masks: DataFrame, model: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``trip_id, label_id, predicted_id`` of the rank-1 fill of every mask."""
    enc = encoded_masks(masks, vocabulary)
    return context_model.top_prediction(enc, model).select("trip_id", "label_id", "predicted_id")
