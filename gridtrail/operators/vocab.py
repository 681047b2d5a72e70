"""Vocabulary: dense integer ids for reserved tokens and cells, and lookups.

The vocabulary stays a distributed table ``(token, token_id, n)``; encoding
and decoding are equi-joins against it (the optimizer broadcasts it when its
runtime size is small), never a driver-side dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranking import rank_by_count_then_token

#: The five reserved tokens, in id order 0-4.
RESERVED_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"]
PAD_ID, UNK_ID, CLS_ID, SEP_ID, MASK_ID = range(5)
UNK_TOKEN = "[UNK]"
MASK_TOKEN = "[MASK]"

#: Tokens that lookups send to all tasks, the most frequent first.
BUSIEST = 2000

VOCAB_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("token_id", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)


def reserved_rows(spark: SparkSession, counts: DataFrame | None = None) -> DataFrame:
    """The reserved tokens; ``n`` is null, or their literal counts from ``counts``."""
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(RESERVED_TOKENS)], "token string, token_id int")
    if counts is None:
        return rows.withColumn("n", F.lit(None).cast("bigint"))
    found = counts.where(F.col("token").isin(RESERVED_TOKENS))
    return rows.join(found, "token", "left").select("token", "token_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def build_vocabulary(counts: DataFrame, reserved_counts: bool = False) -> DataFrame:
    """Vocabulary from ``(token, n)`` counts.

    Reserved tokens take ids 0-4; every other distinct token gets an id from 5
    by ``n`` descending, then token ascending.  With ``reserved_counts`` the
    reserved rows carry their literal counts (0 if absent), else null.
    """
    spark = counts.sparkSession
    others = counts.where(~F.col("token").isin(RESERVED_TOKENS))
    ranked = rank_by_count_then_token(others, "n", "token", "_rank")
    cells = ranked.select("token", (F.col("_rank") + len(RESERVED_TOKENS) - 1).cast("int").alias("token_id"), "n")
    reserved = reserved_rows(spark, counts if reserved_counts else None)
    return reserved.unionByName(cells)


def token_counts(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Occurrences of each token over an array column: ``token, n``."""
    return tokens.select(F.explode(tokens_col).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def _map_elements(
    rows: DataFrame,
    table: DataFrame,
    in_col: str,
    out_col: str,
    join_col: str,
    value_col: str,
    default,
    out_type: str,
    key: str,
    unique_keys: bool,
) -> DataFrame:
    """Replace every element of array ``in_col`` through an equi-join with ``table``.

    Elements are exploded with their position.  The busiest values of the
    table, few by :data:`BUSIEST`, are sent to all tasks, so the many elements
    that have one of them stay where they are; only the rest meet the table in
    a shuffle.  Rows are put together again by sorting ``(pos, value)`` pairs.
    When ``key`` may repeat, they are regrouped by ``(key, hash of the array)``
    and joined back, so repeated keys keep separate arrays (identical arrays
    are encoded once).
    """
    group = [key] if unique_keys else [key, "_arr"]
    src = rows.select(key, in_col) if unique_keys else rows.select(key, F.xxhash64(in_col).alias("_arr"), in_col)
    work = src if unique_keys else src.dropDuplicates([key, "_arr"])
    table = table.select(join_col, value_col, *(["n"] if "n" in table.columns else []))
    order = [F.col("n").desc_nulls_last()] if "n" in table.columns else []
    busiest = table.orderBy(*order, join_col if join_col == "token_id" else value_col).limit(BUSIEST).select(join_col, F.col(value_col).alias("_v"))
    # An empty array keeps one row without a position.
    exploded = work.where(F.col(in_col).isNotNull()).select(*group, F.posexplode_outer(in_col).alias("pos", join_col))
    tried = exploded.join(F.broadcast(busiest), join_col, "left")
    settled = tried.where(F.col("_v").isNotNull() | F.col("pos").isNull()).select(*group, "pos", "_v")
    rest = tried.where(F.col("_v").isNull() & F.col("pos").isNotNull()).select(*group, "pos", join_col)
    rest = rest.join(table.select(join_col, value_col), join_col, "left").select(*group, "pos", F.coalesce(value_col, F.lit(default)).alias("_v"))
    pair = F.when(F.col("pos").isNotNull(), F.struct("pos", "_v"))
    grouped = settled.unionByName(rest).groupBy(*group).agg(F.array_sort(F.collect_list(pair)).alias("_pairs"))
    done = grouped.select(*group, F.transform("_pairs", lambda p: p["_v"]).cast(out_type).alias(out_col))
    if unique_keys:
        return done
    return src.select(key, "_arr").join(done, [key, "_arr"]).drop("_arr")


def encode_tokens(
    rows: DataFrame, vocab: DataFrame, tokens_col: str = "tokens", ids_col: str = "input_ids", key: str = "trip_id", unique_keys: bool = False
) -> DataFrame:
    """Replace each token by its id (unknown tokens by ``[UNK]``'s id), keeping order.

    Set ``unique_keys`` when ``key`` never repeats, which saves a join.
    """
    return _map_elements(rows, vocab, tokens_col, ids_col, "token", "token_id", UNK_ID, "array<int>", key, unique_keys)


def decode_tokens(
    rows: DataFrame, vocab: DataFrame, ids_col: str = "input_ids", tokens_col: str = "tokens", key: str = "trip_id", unique_keys: bool = False
) -> DataFrame:
    """Replace each id by its token (unknown ids by ``[UNK]``), keeping order."""
    return _map_elements(rows, vocab, ids_col, tokens_col, "token_id", "token", UNK_TOKEN, "array<string>", key, unique_keys)


def lookup_ids(df: DataFrame, vocab: DataFrame, token_col: str, id_col: str) -> DataFrame:
    """Add ``id_col``: the id of scalar column ``token_col`` (unknown gives 1, null stays null)."""
    v = vocab.select(F.col("token").alias("_tok"), F.col("token_id").alias("_tid"))
    joined = df.join(v, df[token_col] == v["_tok"], "left")
    return joined.withColumn(id_col, F.when(F.col(token_col).isNull(), None).otherwise(F.coalesce("_tid", F.lit(UNK_ID)))).drop("_tok", "_tid")


def extend_vocabulary(old_vocab: DataFrame, counts: DataFrame) -> DataFrame:
    """Append tokens of ``counts`` missing from ``old_vocab`` after its largest id.

    Existing ids never change.  New tokens are numbered by ``n`` descending,
    then token ascending.  Output: ``token, token_id, is_new``.
    """
    max_id = old_vocab.agg(F.max("token_id")).first()[0]
    start = -1 if max_id is None else int(max_id)
    new = counts.join(old_vocab.select("token"), "token", "left_anti")
    ranked = rank_by_count_then_token(new, "n", "token", "_rank")
    added = ranked.select("token", (F.lit(start) + F.col("_rank")).cast("int").alias("token_id"), F.lit(True).alias("is_new"))
    return old_vocab.select("token", "token_id", F.lit(False).alias("is_new")).unionByName(added)
