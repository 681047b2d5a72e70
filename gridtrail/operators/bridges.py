"""Restore trips recorded at long intervals, from how other trips move between cells.

The archive gives the chance of each move from one cell to the next.  Between
two fixes a trip is then a chain of such moves whose two ends are known.  The
chance of a cell in between is that of reaching it from the first fix, times
that of reaching the second fix from there.  It depends only on the cells of
the two fixes, so every distinct pair is worked out once, however many trips
pass by.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_m
from ..functions.grid import Grid, axial_token, with_token
from ..plans.workspace import materialize
from .analytics import FIX_INTERVAL_S
from .impute import gap_slots
from .ranking import rank_by_count_then_token

#: More than there are cells.
CELLS = 1 << 32


def move_chances(trips: DataFrame, max_kmh: float = 200.0, grid: Grid = Grid()) -> DataFrame:
    """How likely a trip in cell ``a`` is in cell ``b`` at the next position: ``a, b, chance``.

    ``trips`` holds ``status, points`` per trip, and may hold their ``cells``.
    Without those, the points' cells in ``grid`` are worked out move by move
    and get their tokens once the moves are counted, which takes less time.
    Staying in a cell is a move too; steps faster than ``max_kmh`` are GPS
    glitches and don't count.
    """
    n = F.size("points") - 1
    known = ["cells"] if "cells" in trips.columns else []
    ends = [F.slice(c, at, n).alias(f"{c}{at}") for c in ("points", *known) for at in (1, 2)]
    steps = trips.where((F.col("status") == "ok") & (F.size("points") > 1)).select(F.explode(F.arrays_zip(*ends)).alias("s"))
    places = [F.col(f"s.points{at}.{c}").alias(f"{c}{at}") for at in (1, 2) for c in ("lon", "lat")]
    steps = steps.select(*places, *(F.col(f"s.cells{at}").alias(c) for at, c in ((1, "a"), (2, "b")) if known))
    kmh = haversine_m(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2")) / F.lit(1000.0) / F.lit(FIX_INTERVAL_S / 3600.0)
    steps = steps.where(kmh <= max_kmh)
    if known:
        counted = steps.groupBy("a", "b").agg(F.count("*").alias("n"))
    else:
        placed = with_token(with_token(steps, "lon1", "lat1", "a", grid, keep=True), "lon2", "lat2", "b", grid, keep=True)
        counted = placed.groupBy("a_ax", "b_ax").agg(F.count("*").alias("n"))
        counted = counted.select(*(axial_token(F.col(f"{c}_ax"), grid.res).alias(c) for c in "ab"), "n")
    moves = materialize(counted)
    return moves.join(moves.groupBy("a").agg(F.sum("n").alias("_all")), "a").select("a", "b", (F.col("n") / F.col("_all")).alias("chance"))


def _walks(starts: DataFrame, moves: DataFrame, steps: int) -> list[DataFrame]:
    """For 1 to ``steps`` moves from each cell ``start``: the chance ``p`` of having come to ``cell``."""
    at, out = starts.select("start", F.col("start").alias("cell"), F.lit(1.0).alias("p")), []
    for _ in range(steps):
        moved = at.join(moves, at["cell"] == moves["a"]).groupBy("start", F.col("b").alias("cell"))
        at = materialize(moved.agg(F.sum(F.col("p") * F.col("chance")).alias("p")))
        out.append(at)
    return out


def _numbered(pairs: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The cells of ``moves`` with numbers in the order of their tokens, and pairs and moves with numbers for cells."""
    cells = moves.select(F.col("a").alias("token")).union(moves.select("b")).distinct()
    cells = materialize(rank_by_count_then_token(cells.withColumn("n", F.lit(1)), rank_col="number").select("token", "number"))

    def number(rows: DataFrame, *columns: str) -> DataFrame:
        for c in columns:
            rows = rows.withColumnRenamed(c, "token").join(cells, "token").drop("token").withColumnRenamed("number", c)
        return rows

    return cells, materialize(number(pairs, "l_cell", "r_cell")), materialize(number(moves, "a", "b"))


def _chances_between(linked: DataFrame, there: list[DataFrame], back: list[DataFrame], step: int) -> DataFrame:
    """The chance of each possible cell at each position between two fixes: ``l_cell, r_cell, dl, cell, prob``.

    Few cells are within reach of the nearer fix, so its walks are joined
    first, and those from the other fix only pick from them.
    """

    def side(walks: list[DataFrame], start: str, p: str, positions: range) -> DataFrame:
        at = lambda dl: walks[dl - 1 if walks is there else step - dl - 1]
        parts = [at(dl).select(F.col("start").alias(start), F.lit(dl).alias("dl"), "cell", F.col("p").alias(p)) for dl in positions]
        return functools.reduce(DataFrame.union, parts)

    left, right = (lambda where: side(there, "l_cell", "_there", where)), (lambda where: side(back, "r_cell", "_back", where))
    near_left, near_right = range(1, step // 2 + 1), range(step // 2 + 1, step)
    prob = (F.col("_there") * F.col("_back") / F.col("_whole")).alias("prob")
    columns = ["l_cell", "r_cell", "dl", "cell", prob]
    out = linked.join(left(near_left), "l_cell").join(right(near_left), ["r_cell", "dl", "cell"]).select(columns)
    if near_right:
        out = out.union(linked.join(right(near_right), "r_cell").join(left(near_right), ["l_cell", "dl", "cell"]).select(columns))
    return out


def likeliest_between(pairs: DataFrame, moves: DataFrame, step: int) -> DataFrame:
    """The likeliest cell at each position between two fixes ``step`` positions apart.

    ``pairs``: distinct ``l_cell, r_cell``.  Returns ``l_cell, r_cell, dl,
    cell, prob``, with no row for pairs that no chain of moves links.  Chances
    equal to nine decimals go to the smaller token.
    """
    cells, pairs, moves = _numbered(pairs, moves)
    there = _walks(pairs.select(F.col("l_cell").alias("start")).distinct(), moves, step)
    turned = moves.select(F.col("b").alias("a"), F.col("a").alias("b"), "chance")
    back = _walks(pairs.select(F.col("r_cell").alias("start")).distinct(), turned, step - 1)
    whole = there[-1].select(F.col("start").alias("l_cell"), F.col("cell").alias("r_cell"), F.col("p").alias("_whole"))
    linked = materialize(pairs.join(whole, ["l_cell", "r_cell"]))
    # Nine decimals and the cell's number in one integer: the greatest is the best, and is found without sorting.
    order = F.floor(F.col("prob") * 1e9 + 0.5) * CELLS - F.col("cell")
    chances = _chances_between(linked, there, back, step).withColumn("_order", order)
    best = chances.groupBy("l_cell", "r_cell", "dl").agg(F.max("_order").alias("_order"), F.max_by("prob", "_order").alias("prob"))
    best = best.withColumn("cell", F.pmod(-F.col("_order"), F.lit(CELLS)))
    for c in ("l_cell", "r_cell", "cell"):
        best = best.join(cells.select(F.col("number").alias(c), F.col("token").alias(f"_{c}")), c).drop(c).withColumnRenamed(f"_{c}", c)
    return best.select("l_cell", "r_cell", "dl", "cell", "prob")


def restore_trips(fixes: DataFrame, moves: DataFrame, step: int = 8, grid: Grid = Grid()) -> DataFrame:
    """Fill trips of which only every ``step``-th position is known: ``trip_id, pos, lon, lat, source, prob``.

    ``fixes``: ``trip_id, pos, lon, lat``, one row per position; only positions
    divisible by ``step`` are read.  Where the next such fix is missing too,
    the gap stays open.  A filled position gets the centre of its likeliest
    cell (source ``model``), or the straight line between the fixes
    (``interpolated``) if no moves link them; ``prob`` is null for all but the
    former.
    """
    # Fixes may come from a whole feed; only the few that are kept are read again.
    kept = materialize(fixes.where(F.col("pos") % step == 0).select("trip_id", "pos", "lon", "lat"))
    slots = gap_slots(kept, step - 1, grid)
    best = likeliest_between(materialize(slots.where("dl = 1").select("l_cell", "r_cell").distinct()), moves, step)
    filled = slots.join(best, ["l_cell", "r_cell", "dl"], "left")
    known, centre = F.col("cell").isNotNull(), grid.centre(F.col("cell"))
    place = [F.when(known, centre[c]).otherwise(F.col(c)).alias(c) for c in ("lon", "lat")]
    source = F.when(known, F.lit("model")).otherwise(F.lit("interpolated")).alias("source")
    observed = kept.select("trip_id", F.col("pos").cast("int"), "lon", "lat", F.lit("observed").alias("source"), F.lit(None).cast("double").alias("prob"))
    return observed.unionByName(filled.select("trip_id", "pos", *place, source, "prob"))
