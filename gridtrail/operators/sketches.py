"""Heavy hitters in one bounded-memory pass."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Items of ``column`` that hold at least ``phi`` of its values: ``item, approx_n``.

    Spark's frequent-items sketch keeps at most ``tracked`` counters in each
    task, whatever the number of items.  It never counts an item too low, and
    too high by about ``3.5 / tracked`` of all values at most, so every item
    at or above ``phi`` is returned.
    """
    # No more items than this can reach the share, even if all are counted too high.
    k = math.ceil(1 / (phi - 3.5 / tracked))
    found = df.agg(F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"), F.count(column).alias("n"))
    rows = found.select("n", F.inline("top"))
    return rows.where(F.col("count") >= phi * F.col("n")).select("item", F.col("count").cast("bigint").alias("approx_n"))
