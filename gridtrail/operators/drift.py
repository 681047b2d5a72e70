"""How well a fitted context model still describes the trips that arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import utc_date
from ..functions.grid import Grid
from ..plans.workspace import materialize
from .context_model import rank_candidates
from .vocab import UNK_ID, lookup_ids


def daily_model_fit(fixes: DataFrame, model: DataFrame, vocab: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Per UTC day: ``day, n_fixes, unknown_share, n_scored, accuracy``.

    ``fixes`` holds ``trip_id, seq, event_ts, lon, lat``, one row per trip and
    ``seq``.  A fix is scored if its trip also has fixes right before and after
    it: the model names the likeliest cell between those two, and a cell that
    the vocabulary lacks counts as wrong.
    """
    cells = fixes.select("trip_id", "seq", utc_date(F.col("event_ts")).alias("day"), grid.token(F.col("lon"), F.col("lat")).alias("_cell"))
    known = lookup_ids(cells, vocab, "_cell", "cell_id").drop("_cell")
    w = Window.partitionBy("trip_id").orderBy("seq")
    beside = lambda column, step: F.when(F.abs(column("seq").over(w) - F.col("seq")) == step, column("cell_id").over(w))
    scored = known.withColumn("l", beside(F.lag, 1)).withColumn("r", beside(F.lead, 1)).withColumn("dl", F.lit(1)).withColumn("dr", F.lit(1))
    # Fixes of a day with equal cells around them are judged alike, so they are counted first.
    alike = materialize(scored.groupBy("day", "cell_id", "l", "dl", "r", "dr").agg(F.count("*").alias("n")))
    between = alike.where("l IS NOT NULL AND r IS NOT NULL")
    best = rank_candidates(between, model, 1).select("l", "dl", "r", "dr", F.col("token_id").alias("guess"))
    judged = alike.join(best, ["l", "dl", "r", "dr"], "left")
    has_both = F.col("l").isNotNull() & F.col("r").isNotNull()
    right = has_both & (F.col("cell_id") != UNK_ID) & (F.col("cell_id") == F.col("guess"))
    fixes_if = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))
    days = judged.groupBy("day").agg(
        F.sum("n").alias("n_fixes"), fixes_if(F.col("cell_id") == UNK_ID).alias("n_unknown"), fixes_if(has_both).alias("n_scored"), fixes_if(right).alias("n_right")
    )
    return days.select("day", "n_fixes", (F.col("n_unknown") / F.col("n_fixes")).alias("unknown_share"), "n_scored", F.try_divide("n_right", "n_scored").alias("accuracy"))
