"""Fill a hidden cell from contexts of varying length, by partial matching from both sides.

The cells around a position form a path that alternates between its two sides,
nearest first; one path begins on the left, another on the right.  The model
counts which cell stands at a position for every beginning of both paths, so a
context of ``k`` cells extends one of ``k - 1``.

A path's guess mixes all of its beginnings that training has seen: each leaves
the shorter ones a share that grows with the number of different cells it has
met, which tells how much may still be new.  A cell is likely if both paths
find it likely, so their probabilities are multiplied, relative to how common
the cell is anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .context_model import CLS_TOKEN, SEP_TOKEN, UNUSED, with_neighbours

#: Cells of the longest context.
LENGTH = 6
SIDES = ("l", "r")


def _beginnings(left: list[Column], right: list[Column], length: int, first: str) -> list[Column]:
    """Every beginning of the path that starts on side ``first``: its length, kind and cells.

    Those of even length hold as many cells of each side whichever comes
    first, so both paths share them.  Places beyond a trip's ends are empty.
    """
    left, right = ([F.coalesce(c, F.lit(UNUSED)) for c in side] for side in (left, right))
    out = []
    for k in range(1, length + 1):
        more, fewer = (k + 1) // 2, k // 2
        cells = [*left[:more], F.lit("|"), *right[:fewer]] if first == "l" else [*left[:fewer], F.lit("|"), *right[:more]]
        out.append(F.struct(F.lit(k).alias("length"), F.concat_ws(" ", *cells).alias("context")))
    return out


def fit_long_contexts(trips: DataFrame, length: int = LENGTH, tokens_col: str = "tokens") -> DataFrame:
    """Counts ``length, context, token, n`` over all positions of the trips; length 0 is no context."""
    reach = (length + 1) // 2
    around = with_neighbours(trips, tokens_col, CLS_TOKEN, SEP_TOKEN, reach)
    left, right = ([F.col(f"z.{side}{d}") for d in range(1, reach + 1)] for side in SIDES)
    ways = [w for first in SIDES for k, w in enumerate(_beginnings(left, right, length, first), 1) if first == "l" or k % 2]
    none = F.struct(F.lit(0).alias("length"), F.lit(UNUSED).alias("context"))
    keyed = around.select(F.col("z.t").alias("token"), F.explode(F.array(none, *ways)).alias("p"))
    return keyed.groupBy("p.length", "p.context", "token").agg(F.count("*").alias("n"))


def _mask_sides(length: int) -> tuple[list[Column], list[Column]]:
    """The cells on either side of a mask, as :func:`fit_long_contexts` sees them."""
    at, size, reach = F.col("mask_pos"), F.size("masked"), range(1, (length + 1) // 2 + 1)
    left = [F.when(at - d >= 0, F.get("masked", at - d)).when(at - d == -1, F.lit(CLS_TOKEN)) for d in reach]
    right = [F.when(at + d < size, F.get("masked", at + d)).when(at + d == size, F.lit(SEP_TOKEN)) for d in reach]
    return left, right


def fill_from_long_contexts(masks: DataFrame, counts: DataFrame, k: int = 5, length: int = LENGTH) -> DataFrame:
    """The ``k`` likeliest cells of each mask: ``trip_id, rank, token, score``.

    ``masks`` holds ``trip_id, masked, mask_pos``.  ``score`` is the cell's
    share among all cells seen in one of the contexts; equal ones are ordered
    by token.  A mask whose neighbours are both new has no rows.
    """
    paths = F.array(*[F.struct(F.lit(first).alias("first"), b["length"].alias("length"), b["context"].alias("context")) for first in SIDES for b in _beginnings(*_mask_sides(length), length, first)])
    # The counts grow with the archive, so they are never sent whole to every task.
    found = masks.select("trip_id", F.inline(paths)).join(counts.where("length > 0").hint("merge"), ["length", "context"])
    contexts = found.groupBy("trip_id", "first", "length").agg(F.sum("n").alias("total"), F.count("*").alias("distinct"))
    contexts = contexts.withColumn("rest", F.log(F.col("distinct") / (F.col("total") + F.col("distinct"))))
    longer = Window.partitionBy("trip_id", "first").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.exp(F.coalesce(F.sum("rest").over(longer), F.lit(0.0))) / (F.col("total") + F.col("distinct"))
    mixed = found.join(contexts.select("trip_id", "first", "length", weight.alias("weight")), ["trip_id", "first", "length"])

    of = lambda first, value: F.coalesce(F.sum(F.when(F.col("first") == first, value)), F.lit(0.0))
    seen = mixed.groupBy("trip_id", "token").agg(*[of(s, F.col("n") * F.col("weight")).alias(f"{s}_seen") for s in SIDES])
    rest = contexts.groupBy("trip_id").agg(*[F.exp(of(s, F.col("rest"))).alias(f"{s}_rest") for s in SIDES])
    anywhere = counts.where("length = 0")
    common = anywhere.select("token", (F.col("n") / anywhere.agg(F.sum("n")).scalar()).alias("common"))
    judged = seen.join(rest, "trip_id").join(common, "token")
    side = lambda s: F.col(f"{s}_seen") + F.col(f"{s}_rest") * F.col("common")
    likely = judged.select("trip_id", "token", (side("l") * side("r") / F.col("common")).alias("likely"))
    shares = likely.select("trip_id", "token", (F.col("likely") / F.sum("likely").over(Window.partitionBy("trip_id"))).alias("score"))
    best = Window.partitionBy("trip_id").orderBy(F.round("score", 12).desc(), "token")
    return shares.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("trip_id", "rank", "token", "score")
