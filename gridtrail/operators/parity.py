"""How far two divisions of the same points into cells agree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import valid_coordinates
from ..functions.grid import Grid
from ..plans.workspace import materialize


def _pairs(n: str) -> Column:
    """Pairs of points among ``n``, as a double: they outgrow whole numbers."""
    return F.sum(F.col(n).cast("double") * (F.col(n) - 1) / 2)


def cell_parity(points: DataFrame, resolutions: Sequence[int] = (7, 8, 9, 10), grid: Grid = Grid()) -> DataFrame:
    """Compare this grid's cells with another indexer's at each resolution.

    ``points`` holds ``lon, lat, cell_id``.  Points without a valid position or
    an id are left out, and ids are compared without case.  The ids need not
    look alike: two divisions agree if they put the same points together.  All
    pairs of points are judged from the counts of points for each pair of
    cells, so no two points ever meet.  Returns per ``res``:

    * ``n_points``, ``n_cells`` and ``n_other_cells``;
    * ``together_here``: of the pairs that share a cell of this grid, those
      that also share one of the other;
    * ``together_there``: the same the other way round;
    * ``adjusted_rand``: 1 for equal divisions, about 0 for unrelated ones.

    Shares are null where no two points share a cell.
    """
    known = points.where(valid_coordinates(F.col("lon"), F.col("lat")) & F.col("cell_id").isNotNull())
    cells = F.array(*[F.struct(F.lit(r).alias("res"), replace(grid, res=r).token(F.col("lon"), F.col("lat")).alias("cell")) for r in resolutions])
    rows = known.select(F.lower("cell_id").alias("other"), F.inline(cells))
    table = materialize(rows.groupBy("res", "cell", "other").agg(F.count("*").alias("n")))

    side = lambda c: table.groupBy("res", c).agg(F.sum("n").alias("n")).groupBy("res").agg(F.count("*").alias(f"n_{c}"), _pairs("n").alias(f"{c}_pairs"))
    both = table.groupBy("res").agg(F.sum("n").alias("n_points"), _pairs("n").alias("both"))
    joined = both.join(side("cell"), "res").join(side("other"), "res")
    expected = F.try_divide(F.col("cell_pairs") * F.col("other_pairs"), F.col("n_points").cast("double") * (F.col("n_points") - 1) / 2)
    highest = (F.col("cell_pairs") + F.col("other_pairs")) / 2
    return joined.select(
        "res",
        "n_points",
        F.col("n_cell").alias("n_cells"),
        F.col("n_other").alias("n_other_cells"),
        F.try_divide("both", "cell_pairs").alias("together_here"),
        F.try_divide("both", "other_pairs").alias("together_there"),
        F.try_divide(F.col("both") - expected, highest - expected).alias("adjusted_rand"),
    )
