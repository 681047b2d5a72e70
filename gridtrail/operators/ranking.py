"""Exact global ranks without a single-partition window.

A ``row_number()`` over the whole table runs in one task.  Instead, rows are
put in buckets by a key that is monotone in the sort order; bucket sizes are
counted (a small table), turned into offsets, and each row's rank is its
bucket's offset plus its ``row_number`` inside the bucket.  Each bucket is one
window partition, so the work spreads over as many tasks as there are buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import HASH_BITS


def rank_by_buckets(
    df: DataFrame,
    bucket_cols: list[str],
    bucket_order: list[Column],
    row_order: list[Column],
    rank_col: str = "rank",
    broadcast_offsets: bool = False,
) -> DataFrame:
    """Add a 1-based ``rank_col`` following ``bucket_order`` then ``row_order``.

    ``bucket_cols`` must be columns of ``df`` whose order (``bucket_order``,
    expressed over the same columns) agrees with the full sort order.  Set
    ``broadcast_offsets`` only when the number of buckets has a fixed bound.
    The row count of ``df`` is added as ``_total``.
    """
    sizes = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        *bucket_cols,
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias("_total"),
    )
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(*bucket_cols).orderBy(*row_order)
    ranked = df.join(offsets, bucket_cols).withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
    return ranked.drop("_offset")


def rank_by_hash(df: DataFrame, hash_col: str, tie_col: str, rank_col: str = "rank", bucket_bits: int = 16) -> DataFrame:
    """Rank rows from 1 by ``(hash_col, tie_col)``, for a uniform 60-bit hash.

    The leading ``bucket_bits`` bits of the hash form at most
    ``2**bucket_bits`` buckets of near-equal size, so the offsets table has a
    fixed bound and is broadcast.
    """
    with_bucket = df.withColumn("_bucket", F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits))
    ranked = rank_by_buckets(
        with_bucket,
        ["_bucket"],
        [F.col("_bucket")],
        [F.col(hash_col), F.col(tie_col)],
        rank_col,
        broadcast_offsets=True,
    )
    return ranked.drop("_bucket", "_total")


def rank_with_total_by_hash(df: DataFrame, hash_col: str, tie_col: str, rank_col: str = "rank", bucket_bits: int = 16) -> DataFrame:
    """As :func:`rank_by_hash`, keeping the row count of ``df`` as ``_total``."""
    with_bucket = df.withColumn("_bucket", F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits))
    ranked = rank_by_buckets(with_bucket, ["_bucket"], [F.col("_bucket")], [F.col(hash_col), F.col(tie_col)], rank_col, True)
    return ranked.drop("_bucket")


def rank_by_count_then_token(
    df: DataFrame,
    count_col: str = "n",
    token_col: str = "token",
    rank_col: str = "rank",
    prefix_len: int = 9,
) -> DataFrame:
    """Rank distinct tokens from 1 by ``count desc, token asc`` (binary order).

    Buckets are ``(count, token prefix)``: the busiest counts are rare and the
    rarest counts are split by prefix, so no single count value (such as the
    long tail of tokens seen once) lands in one task.  Strings compare in
    binary (UTF-8 byte) order in Spark, as required.
    """
    with_bucket = df.withColumn("_prefix", F.substring(F.col(token_col), 1, prefix_len))
    # Offsets of counts first (one row per distinct count), then of prefixes within a count.
    per_count = with_bucket.groupBy(count_col).agg(F.count(F.lit(1)).alias("_k"))
    count_before = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    count_offsets = per_count.select(count_col, F.coalesce(F.sum("_k").over(count_before), F.lit(0)).alias("_count_offset"))
    per_prefix = with_bucket.groupBy(count_col, "_prefix").agg(F.count(F.lit(1)).alias("_k"))
    prefix_before = Window.partitionBy(count_col).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    prefix_offsets = per_prefix.select(count_col, "_prefix", F.coalesce(F.sum("_k").over(prefix_before), F.lit(0)).alias("_prefix_offset"))
    within = Window.partitionBy(count_col, "_prefix").orderBy(F.col(token_col))
    ranked = (
        with_bucket.join(prefix_offsets, [count_col, "_prefix"])
        .join(count_offsets, [count_col])
        .withColumn(rank_col, (F.col("_count_offset") + F.col("_prefix_offset") + F.row_number().over(within)).cast("long"))
    )
    return ranked.drop("_prefix", "_count_offset", "_prefix_offset")
