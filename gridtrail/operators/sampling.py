"""Reproducible splits, samples, masks and batches.

Every random choice is a seeded hash of the row key (``functions.hashing``),
never ``rand()``: results do not depend on partitioning, row order or the
number of executors, and a rerun gives identical output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from .ranking import rank_by_hash, rank_with_total_by_hash
from .vocab import MASK_ID, MASK_TOKEN

SPLITS = ("train", "eval", "test")
IGNORE_LABEL = -100


def normalize_sentences(sentences: DataFrame, key: str = "seq_id") -> DataFrame:
    """Sentences to clean token arrays: ``trip_id, tokens``.

    Text is trimmed of white space at both ends and split on runs of white
    space; null, empty and blank sentences give no row.  Case and literal
    reserved tokens are kept.
    """
    trimmed = F.regexp_replace(F.col("sentence"), r"^\s+|\s+$", "")
    rows = sentences.select(F.col(key).alias("trip_id"), trimmed.alias("_s")).where(F.col("_s").isNotNull() & (F.col("_s") != ""))
    return rows.select("trip_id", F.split("_s", r"\s+").alias("tokens"))


def split_trips(trips: DataFrame, seed: int = 42, holdout_every: int = 20, test_share_of_holdout: int = 5) -> DataFrame:
    """Seeded 95/4/1 split of distinct ``trip_id``: ``trip_id, split``.

    Trips are ranked by ``(H('seed:split:trip_id'), trip_id)``.  With
    ``holdout = ceil(N / 20)`` and ``test = ceil(holdout / 5)``, the first
    ``test`` ranks are test, the rest of the holdout eval, all others train.
    """
    ids = trips.select("trip_id").distinct().withColumn("_h", seeded_hash(seed, "split", F.col("trip_id")))
    ranked = rank_with_total_by_hash(ids, "_h", "trip_id", "_rank")
    holdout = F.ceil(F.col("_total") / F.lit(holdout_every))
    test = F.ceil(holdout / F.lit(test_share_of_holdout))
    split = F.when(F.col("_rank") <= test, "test").when(F.col("_rank") <= holdout, "eval").otherwise("train")
    return ranked.select("trip_id", split.alias("split"))


def join_splits(tokens: DataFrame, splits: DataFrame) -> DataFrame:
    """The trips with their ``split`` added.

    Compressed files make the tokens look small, but they are the whole corpus
    and must never be sent to every task.
    """
    return tokens.hint("merge").join(splits, "trip_id")


def split_sizes(splits: DataFrame) -> DataFrame:
    """Trips per split, all three splits present."""
    spark = splits.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = splits.groupBy("split").agg(F.count(F.lit(1)).alias("n_trips"))
    return names.join(counts, "split", "left").select("split", F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"))


def sample_trips(trips: DataFrame, seed: int = 7, percent: int = 1) -> DataFrame:
    """Rows whose ``H('seed:sample:trip_id') mod 100`` is below ``percent``."""
    return trips.where(F.pmod(seeded_hash(seed, "sample", F.col("trip_id")), F.lit(100)) < percent)


def mask_one_cell(trips: DataFrame, seed: int = 0, max_len: int = 500) -> DataFrame:
    """Hide one seeded token per trip: ``trip_id, masked, mask_pos, label``.

    Tokens are cut to ``max_len`` first, so the mask always lands in what the
    model sees; ``mask_pos = H('seed:mask:trip_id') mod n``.
    """
    cut = trips.where(F.size("tokens") > 0).select("trip_id", F.slice("tokens", 1, max_len).alias("_t"))
    pos = F.pmod(seeded_hash(seed, "mask", F.col("trip_id")), F.size("_t")).cast("int")
    with_pos = cut.withColumn("mask_pos", pos)
    masked = F.transform("_t", lambda t, i: F.when(i == F.col("mask_pos"), F.lit(MASK_TOKEN)).otherwise(t))
    return with_pos.select(
        "trip_id",
        masked.alias("masked"),
        "mask_pos",
        F.get(F.col("_t"), F.col("mask_pos")).alias("label"),
    )


def mask_neighbours(masks: DataFrame) -> DataFrame:
    """Add ``left_token`` and ``right_token`` around each mask (null beyond the ends)."""
    return masks.withColumn("left_token", F.get(F.col("masked"), F.col("mask_pos") - 1)).withColumn(
        "right_token", F.get(F.col("masked"), F.col("mask_pos") + 1)
    )


def mlm_mask(examples: DataFrame, vocab_size: int, seed: int = 0, epoch: int = 0, rate_percent: int = 15) -> DataFrame:
    """Masked-language-model corruption of ``input_ids``: ``trip_id, input_ids, labels``.

    A position with an id above 4 is selected when
    ``H(s:mlm:trip_id:pos) mod 100 < 15`` (``s = seed:epoch``).  A selected id
    becomes ``[MASK]`` (8 in 10), a seeded random id (1 in 10) or stays
    (1 in 10).  ``labels`` holds the original id where selected, else -100.
    """
    s = f"{seed}:{epoch}"

    def h(kind: str, i):
        return seeded_hash(s, kind, F.col("trip_id"), i)

    def selected(x, i):
        return (x > MASK_ID) & (F.pmod(h("mlm", i), F.lit(100)) < rate_percent)

    def corrupt(x, i):
        action = F.pmod(h("act", i), F.lit(10))
        rnd = F.pmod(h("rnd", i), F.lit(vocab_size)).cast("int")
        new = F.when(action <= 7, F.lit(MASK_ID)).when(action == 8, rnd).otherwise(x)
        return F.when(selected(x, i), new).otherwise(x)

    return examples.select(
        "trip_id",
        F.transform("input_ids", corrupt).alias("input_ids"),
        F.transform("input_ids", lambda x, i: F.when(selected(x, i), x).otherwise(F.lit(IGNORE_LABEL))).alias("labels"),
    )


def pad_batches(rows: DataFrame, seed: int = 0, batch_size: int = 32) -> DataFrame:
    """Seeded batches of ``batch_size``, right-padded to each batch's longest.

    Output: ``trip_id, batch_id, input_ids, labels, attention_mask``; ids pad
    with 0, labels with -100.  The per-batch maximum is a window over one
    batch (at most ``batch_size`` rows).
    """
    hashed = rows.withColumn("_h", seeded_hash(seed, "batch", F.col("trip_id")))
    ranked = rank_by_hash(hashed, "_h", "trip_id", "_rank")
    batched = ranked.withColumn("batch_id", F.floor((F.col("_rank") - 1) / F.lit(batch_size)).cast("int"))
    longest = F.max(F.size("input_ids")).over(Window.partitionBy("batch_id"))
    padded = batched.withColumn("_L", longest).withColumn("_k", F.col("_L") - F.size("input_ids"))
    return padded.select(
        "trip_id",
        "batch_id",
        F.concat("input_ids", F.array_repeat(F.lit(0), F.col("_k"))).alias("input_ids"),
        F.concat("labels", F.array_repeat(F.lit(IGNORE_LABEL), F.col("_k"))).alias("labels"),
        F.concat(F.array_repeat(F.lit(1), F.size("input_ids")), F.array_repeat(F.lit(0), F.col("_k"))).alias("attention_mask"),
    )
