"""GPS glitches: single fixes far off the road, which would become junk cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_m
from .analytics import FIX_INTERVAL_S


def without_glitches(points: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Drop points that imply more than ``max_kmh`` both from the point before and to the one after.

    ``points`` holds ``trip_id, pos, lon, lat``.  Neighbours are those of the
    trip as it was recorded, glitches included, at the next positions.  A
    trip's first and last point always stay.
    """
    w = Window.partitionBy("trip_id").orderBy("pos")
    step = F.struct("pos", "lon", "lat")
    both = points.withColumn("_before", F.lag(step).over(w)).withColumn("_after", F.lead(step).over(w))

    def too_fast(other: str):
        metres = haversine_m(F.col(f"{other}.lon"), F.col(f"{other}.lat"), F.col("lon"), F.col("lat"))
        next_to = F.abs(F.col(f"{other}.pos") - F.col("pos")) == 1
        return F.coalesce(next_to & (metres / 1000.0 / (FIX_INTERVAL_S / 3600.0) > max_kmh), F.lit(False))

    return both.where(~(too_fast("_before") & too_fast("_after"))).drop("_before", "_after")
