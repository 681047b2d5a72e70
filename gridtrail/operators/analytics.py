"""Trip analytics over parsed and indexed trips.

Inputs are DataFrames produced by ``operators.trips``; outputs are small
grouped tables.  Every grouping is a hash aggregate with map-side partial
aggregation, so a hot key (a busy cell, a dominant taxi) is combined in each
map task before the shuffle.  Per-trip sequence work (first/last cell,
distances, runs) is done with array functions inside the trip's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_m, utc_date, utc_hour_of_day, utc_hour_start, utc_month_start
from ..functions.grid import Grid, points_to_tokens, with_token
from .trips import collapse_repeats, explode_cells

FIX_INTERVAL_S = 15


def cell_frequencies(cells: DataFrame) -> DataFrame:
    """Point visits per cell: ``cell, n``."""
    return explode_cells(cells).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))


def point_cells(parsed: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """``cell`` of every point of every ok trip, indexed after the explode.

    Indexing exploded points is a flat projection (generated code, with
    common subexpressions shared), cheaper than indexing inside the arrays
    when only per-point results are needed.
    """
    pts = parsed.select(F.explode("points").alias("p")).select(F.col("p.lon").alias("_lon"), F.col("p.lat").alias("_lat"))
    return with_token(pts, "_lon", "_lat", "cell", grid).select("cell")


def cell_counts(parsed: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Point visits per cell from parsed rows: ``cell, n`` (same as :func:`cell_frequencies`)."""
    return point_cells(parsed, grid).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))


def corpus_stats(parsed_cells: DataFrame) -> DataFrame:
    """Trip, point, cell and vocabulary counts from parsed rows.

    ``parsed_cells`` must hold every input row with ``status`` and
    ``n_points``, and either ``cells`` (already indexed) or ``points``.

    Trips are read once: each gives one row per point, or a single one if it
    has none, and its first row carries the trip's own counts.  The rows are
    added up by cell, which also counts the distinct cells.
    """
    indexed = "cells" in parsed_cells.columns
    rows = parsed_cells.select("status", "n_points", F.posexplode_outer("cells" if indexed else "points").alias("_pos", "_at"))
    if indexed:
        rows = rows.withColumn("cell", F.col("_at"))
    else:
        rows = with_token(rows.withColumn("_lon", F.col("_at.lon")).withColumn("_lat", F.col("_at.lat")), "_lon", "_lat", "cell", Grid())
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    by_cell = rows.groupBy("cell").agg(
        F.count_if(first).alias("n_trips"),
        F.count_if(first & (F.col("status") == "empty")).alias("n_empty"),
        F.count_if(first & (F.col("status") == "invalid")).alias("n_invalid"),
        F.sum(F.when(first & (F.col("status") == "ok"), F.col("n_points")).otherwise(0)).alias("n_points"),
    )
    totals = by_cell.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in by_cell.columns[1:]], F.count("cell").alias("n_cells"))
    return totals.withColumn("vocab_size", F.col("n_cells") + 5)


def length_stats(cells: DataFrame) -> DataFrame:
    """Count, mean, max and min length of non-empty trips."""
    n = F.size("cells")
    return cells.where(n > 0).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.avg(n).cast("double").alias("avg_length"),
        F.max(n).cast("int").alias("max_length"),
        F.min(n).cast("int").alias("min_length"),
    )


def top_cells(freqs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest cells (``n`` desc, cell asc) with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    own ``k`` best rows and only those reach the final merge.
    """
    best = freqs.orderBy(F.col("n").desc(), F.col("cell")).limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("cell"))).cast("int").alias("rank"), "cell", "n")


def cell_trip_counts(points: DataFrame) -> DataFrame:
    """Per cell: distinct trips, distinct taxis and points (``points`` has taxi_id)."""
    per_trip = points.groupBy("cell", "trip_id", "taxi_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_trip.groupBy("cell").agg(
        F.count_distinct("trip_id").alias("n_trips"),
        F.count_distinct("taxi_id").alias("n_taxis"),
        F.sum("_n").cast("bigint").alias("n_points"),
    )


LENGTH_BUCKETS = ["invalid", "0", "1-9", "10-49", "50-99", "100-499", "500+"]


def length_histogram(parsed: DataFrame) -> DataFrame:
    """Trips per length bucket; all buckets present."""
    n = F.col("n_points")
    bucket = (
        F.when(F.col("status") == "invalid", "invalid")
        .when(n == 0, "0")
        .when(n < 10, "1-9")
        .when(n < 50, "10-49")
        .when(n < 100, "50-99")
        .when(n < 500, "100-499")
        .otherwise("500+")
    )
    counts = parsed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_trips"))
    spark = parsed.sparkSession
    names = spark.createDataFrame([(b,) for b in LENGTH_BUCKETS], "bucket string")
    return names.join(counts, "bucket", "left").select("bucket", F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"))


def clean_call_type(c) -> F.Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def call_type_mix(parsed: DataFrame) -> DataFrame:
    """Trips and ok points per (normalised call type, day type)."""
    return parsed.groupBy(clean_call_type(F.col("call_type")).alias("call_type"), "day_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n_points"))), F.lit(0)).cast("bigint").alias("n_points"),
    )


def cell_transitions(cells: DataFrame) -> DataFrame:
    """Moves between consecutive distinct cells: ``from_cell, to_cell, n``."""
    collapsed = collapse_repeats(cells)
    pairs = collapsed.select(F.explode(F.arrays_zip(F.slice("cells", 1, F.greatest(F.size("cells") - 1, F.lit(0))), F.slice("cells", 2, F.size("cells")))).alias("p"))
    return pairs.groupBy(F.col("p.0").alias("from_cell"), F.col("p.1").alias("to_cell")).agg(F.count(F.lit(1)).alias("n"))


def origin_destination(indexed: DataFrame) -> DataFrame:
    """Trips per (first cell, last cell, UTC start hour) of non-empty trips."""
    trips = indexed.where(F.size("cells") > 0)
    return trips.groupBy(
        F.get(F.col("cells"), 0).alias("origin"),
        F.element_at("cells", -1).alias("destination"),
        utc_hour_of_day(F.col("start_ts")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_trips"))


def trips_per_taxi_day(indexed_all: DataFrame, taxis: DataFrame) -> DataFrame:
    """Per (taxi, UTC day): operator, trips, ok points and distinct cells.

    ``indexed_all`` holds every deduplicated trip with ``status``, ``n_points``
    and ``cells`` (null for invalid).  Taxis are a fixed-size dimension.
    """
    day = utc_date(F.col("start_ts")).alias("day")
    with_day = indexed_all.select("taxi_id", day, "status", "n_points", "cells")
    base = with_day.groupBy("taxi_id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n_points"))), F.lit(0)).cast("bigint").alias("n_points"),
    )
    cells = (
        with_day.where(F.col("status") == "ok")
        .select("taxi_id", "day", F.explode("cells").alias("cell"))
        .groupBy("taxi_id", "day")
        .agg(F.count_distinct("cell").alias("n_cells"))
    )
    ops = taxis.select("taxi_id", F.trim("operator").alias("operator"))
    out = base.join(cells, ["taxi_id", "day"], "left").join(F.broadcast(ops), "taxi_id", "left")
    return out.select("taxi_id", "day", "operator", "n_trips", "n_points", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"))


def stand_trip_stats(indexed_all: DataFrame, stands: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Per stand: stand-ordered trips, mean points and share starting in the stand's cell."""
    stand_cells = stands.select("stand_id", "name", grid.token(F.col("lon"), F.col("lat")).alias("stand_cell"))
    b = indexed_all.where((clean_call_type(F.col("call_type")) == "B") & F.col("origin_stand").isNotNull())
    trips = b.join(F.broadcast(stand_cells.select("stand_id", "stand_cell")), b["origin_stand"] == F.col("stand_id"))
    good = (F.col("status") == "ok") & (F.col("n_points") > 0)
    agg = trips.groupBy("stand_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(F.when(good, F.col("n_points"))).alias("avg_points"),
        F.count(F.when(good, 1)).alias("_good"),
        F.count(F.when(good & (F.get(F.col("cells"), 0) == F.col("stand_cell")), 1)).alias("_at"),
    )
    out = stand_cells.join(agg, "stand_id", "left")
    return out.select(
        "stand_id",
        "name",
        F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"),
        F.col("avg_points").cast("double"),
        F.try_divide(F.col("_at").cast("double"), F.col("_good")).alias("share_at_stand"),
    )


def path_km(points) -> F.Column:
    """Summed great-circle length in km of an ``array<struct<lon,lat>>``."""
    legs = F.expr(
        "transform(sequence(1, greatest(size(points) - 1, 1)), i -> IF(i < size(points), "
        "named_struct('a', get(points, i - 1), 'b', get(points, i)), NULL))"
    )
    dist = F.aggregate(
        legs,
        F.lit(0.0),
        lambda acc, x: acc + F.when(x.isNull(), F.lit(0.0)).otherwise(haversine_m(x["a"]["lon"], x["a"]["lat"], x["b"]["lon"], x["b"]["lat"])),
    )
    return dist / F.lit(1000.0)


def trip_distance(parsed: DataFrame) -> DataFrame:
    """Per ok trip: ``trip_id, n_points, km, duration_s``."""
    ok = parsed.where(F.col("status") == "ok")
    n = F.col("n_points")
    return ok.select(
        "trip_id",
        n.cast("int").alias("n_points"),
        path_km(F.col("points")).alias("km"),
        F.when(n > 0, (n - 1) * FIX_INTERVAL_S).cast("bigint").alias("duration_s"),
    )


def operator_activity(parsed: DataFrame, taxis: DataFrame) -> DataFrame:
    """Per (normalised operator, UTC month): trips, taxis and km of ok trips."""
    ops = taxis.select("taxi_id", F.lower(F.trim("operator")).alias("operator"))
    with_km = parsed.select(
        "taxi_id",
        utc_month_start(F.col("start_ts")).alias("month"),
        F.when(F.col("status") == "ok", path_km(F.col("points"))).alias("km"),
    )
    joined = with_km.join(F.broadcast(ops), "taxi_id", "left").withColumn("operator", F.coalesce("operator", F.lit("unknown")))
    return joined.groupBy("operator", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.count_distinct("taxi_id").alias("n_taxis"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"),
    )


def gps_jump_points(points: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Points whose implied speed from the previous point exceeds ``max_kmh``.

    ``points`` is ``trip_id, pos, lon, lat`` with unique ``(trip_id, pos)``;
    the previous point comes from ``lag`` over the trip's window.
    """
    w = Window.partitionBy("trip_id").orderBy("pos")
    prev = points.withColumn("_plon", F.lag("lon").over(w)).withColumn("_plat", F.lag("lat").over(w)).withColumn("_ppos", F.lag("pos").over(w))
    speed = haversine_m(F.col("_plon"), F.col("_plat"), F.col("lon"), F.col("lat")) / F.lit(1000.0) / F.lit(FIX_INTERVAL_S / 3600.0)
    return (
        prev.where((F.col("pos") > 0) & (F.col("_ppos") == F.col("pos") - 1))
        .withColumn("speed_kmh", speed)
        .where(F.col("speed_kmh") > max_kmh)
        .select("trip_id", "pos", "lon", "lat", "speed_kmh")
    )


def trip_bounding_boxes(indexed: DataFrame) -> DataFrame:
    """Per ok non-empty trip: bounding box and first and last cell."""
    ok = indexed.where((F.col("status") == "ok") & (F.size("points") > 0))
    lons = F.transform("points", lambda p: p["lon"])
    lats = F.transform("points", lambda p: p["lat"])
    return ok.select(
        "trip_id",
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
        F.get(F.col("cells"), 0).alias("first_cell"),
        F.element_at("cells", -1).alias("last_cell"),
    )


def cell_dwell_time(cells: DataFrame) -> DataFrame:
    """Per cell: runs, standing seconds (15 s per repeat) and longest run."""
    collapsed = collapse_repeats(cells)
    runs = collapsed.select(F.explode(F.arrays_zip("cells", "runs")).alias("x"))
    return runs.groupBy(F.col("x.cells").alias("cell")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.sum((F.col("x.runs") - 1) * FIX_INTERVAL_S).cast("bigint").alias("dwell_s"),
        F.max("x.runs").cast("int").alias("max_run"),
    )


def hourly_trip_volume(parsed: DataFrame) -> DataFrame:
    """Per UTC hour: trips started, distinct taxis and empty trips."""
    return parsed.groupBy(utc_hour_start(F.col("start_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"),
        F.count_distinct("taxi_id").alias("n_taxis"),
        F.count(F.when(F.col("status") == "empty", 1)).cast("bigint").alias("n_empty"),
    )


def approx_distinct_cells(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact points and a HyperLogLog++ estimate of distinct cells.

    HLL sketches merge across partitions without growing, so the estimate's
    relative error (about ``rsd``) holds at any scale.
    """
    return points.groupBy(utc_date(F.col("start_ts")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.approx_count_distinct("cell", rsd).cast("bigint").alias("approx_cells"),
    )


def approx_length_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p25/p50/p75/p99 of ok non-empty trip lengths.

    ``percentile_approx`` returns actual values with rank error about
    ``1/accuracy`` of the count, from mergeable per-partition summaries.
    """
    ok = parsed.where((F.col("status") == "ok") & (F.col("n_points") > 0))
    q = F.percentile_approx("n_points", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = ok.agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"), q.alias("q"))
    return agg.select("n_trips", *[F.get(F.col("q"), i).cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def resolution_sweep(parsed: DataFrame, resolutions=(7, 8, 9, 10), lat0: float = 41.15) -> DataFrame:
    """Distinct cells, points and share of repeated consecutive cells per resolution.

    One pass over the points: each point is zipped with its predecessor
    (a shifted copy of the trip's array, no per-element lambda), both are
    indexed at every resolution in staged flat projections, and one grouped
    aggregate per resolution counts points, repeats and distinct cells.
    """
    ok = parsed.where(F.col("status") == "ok").select("points")
    prev = F.slice(F.concat(F.array(F.lit(None).cast("struct<lon:double,lat:double>")), F.col("points")), 1, F.size("points"))
    pairs = ok.select(F.explode(F.arrays_zip(F.col("points").alias("p"), prev.alias("q"))).alias("z")).select(
        F.col("z.p.lon").alias("plon"), F.col("z.p.lat").alias("plat"), F.col("z.q.lon").alias("qlon"), F.col("z.q.lat").alias("qlat")
    )
    per_res = []
    for res in resolutions:
        g = Grid(res, lat0)
        pairs = with_token(with_token(pairs, "plon", "plat", f"c{res}", g), "qlon", "qlat", f"b{res}", g)
        per_res.append(
            F.struct(
                F.lit(res).alias("res"),
                F.col(f"c{res}").alias("cell"),
                F.col("qlon").isNotNull().cast("int").alias("has_prev"),
                (F.col("qlon").isNotNull() & (F.col(f"c{res}") == F.col(f"b{res}"))).cast("int").alias("repeat"),
            )
        )
    rows = pairs.select(F.explode(F.array(*per_res)).alias("x"))
    out = rows.groupBy(F.col("x.res").alias("res")).agg(
        F.count_distinct("x.cell").alias("n_cells"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum("x.repeat").alias("_rep"),
        F.sum("x.has_prev").alias("_pairs"),
    )
    return out.select(
        F.col("res").cast("int"),
        F.col("n_cells").cast("bigint"),
        F.col("n_points").cast("bigint"),
        F.try_divide(F.col("_rep").cast("double"), F.col("_pairs")).alias("repeat_share"),
    )
