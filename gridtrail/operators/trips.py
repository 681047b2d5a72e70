"""Trip-level operators: parse, index, explode and clean raw trip rows.

All are ``DataFrame -> DataFrame`` functions over a table with ``trip_id``
and ``polyline`` (plus whatever else the caller keeps) and compose with
``DataFrame.transform``.  Cells are computed with ``transform`` over the
point array, so a trip never leaves its row and nothing shuffles until an
operator groups by something.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grid import Grid, points_to_tokens
from ..functions.polyline import barrier, parse_stages

TRIP_COLUMNS = [
    "trip_id",
    "call_type",
    "origin_call",
    "origin_stand",
    "taxi_id",
    "start_ts",
    "day_type",
    "missing_data",
    "polyline",
    "ingested_at",
]


def with_parsed(trips: DataFrame, polyline: str = "polyline", axis_order: str = "lonlat") -> DataFrame:
    """Add ``status``, ``reason``, ``points`` and ``n_points`` from the polyline text."""
    return parse_stages(trips, polyline, axis_order=axis_order)


def parse_polylines(trips: DataFrame) -> DataFrame:
    """One row per input row: ``trip_id, status, points, n_points``."""
    return with_parsed(trips).select("trip_id", "status", "points", "n_points")


def with_cells(parsed: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Add ``cells`` (one token per point, in order) to parsed rows that are ok or empty."""
    # Filters on the cells, such as for empty trips, must not work them out a second time.
    return barrier(parsed.where(F.col("status") != "invalid").withColumn("cells", points_to_tokens(F.col("points"), grid)), ["cells"])


def index_cells(trips: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """``trip_id, cells`` for every row whose polyline is ok or empty."""
    return with_cells(with_parsed(trips), grid).select("trip_id", "cells")


def index_keyless_trips(polylines: DataFrame, grid: Grid = Grid(), axis_order: str = "lonlat", block: int = 10_000) -> DataFrame:
    """Trips that are nothing but a polyline text, with a key: ``trip_key, polyline, status, cells``.

    The key is the text's MD5 and a number from 1 among equal texts, so it
    depends on neither row order nor files.  Each distinct text is parsed once.
    Its copies are numbered in blocks, as one text may have very many.
    """
    parsed = with_parsed(polylines.groupBy("polyline").agg(F.count("*").alias("n")), axis_order=axis_order)
    indexed = parsed.withColumn("cells", F.when(F.col("status") != "invalid", points_to_tokens(F.col("points"), grid)))
    starts = F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"), F.lit(block).cast("long"))).alias("_first")
    blocks = indexed.select("polyline", "status", "cells", "n", starts)
    rows = blocks.withColumn("_number", F.explode(F.sequence("_first", F.least(F.col("n"), F.col("_first") + block - 1))))
    key = F.concat_ws(":", F.md5(F.coalesce("polyline", F.lit(""))), "_number")
    return rows.select(key.alias("trip_key"), "polyline", "status", "cells")


def explode_cells(cells: DataFrame) -> DataFrame:
    """One row per cell visit: ``trip_id, pos, cell`` (empty trips give none)."""
    return cells.select("trip_id", F.posexplode("cells").alias("pos", "cell"))


def drop_empty_trips(cells: DataFrame) -> DataFrame:
    """Rows whose ``cells`` array has at least one element, unchanged."""
    return cells.where(F.size("cells") > 0)


def cell_sequences(cells: DataFrame) -> DataFrame:
    """``trip_id, sequence``: non-empty trips' cells joined by one space."""
    return drop_empty_trips(cells).select("trip_id", F.array_join("cells", " ").alias("sequence"))


def tokenize_sequences(sequences: DataFrame) -> DataFrame:
    """Split each sequence on single spaces: ``trip_id, tokens``."""
    return sequences.select("trip_id", F.split("sequence", " ").alias("tokens"))


def trip_points(parsed: DataFrame, grid: Grid = Grid(), keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per point of each ok trip: ``trip_id, pos, lon, lat, cell`` (+ ``keep``)."""
    ok = parsed.where(F.col("status") == "ok")
    pts = ok.select("trip_id", *keep, F.posexplode("points").alias("pos", "p"))
    return pts.select(
        "trip_id",
        *keep,
        "pos",
        F.col("p.lon").alias("lon"),
        F.col("p.lat").alias("lat"),
        grid.token(F.col("p.lon"), F.col("p.lat")).alias("cell"),
    )


def cell_centres(cells: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Centre ``lon, lat`` of every distinct cell token in ``cells``."""
    distinct = explode_cells(cells).select("cell").distinct()
    return distinct.select("cell", grid.centre(F.col("cell")).alias("c")).select("cell", "c.lon", "c.lat")


def dedupe_trip_deliveries(trips: DataFrame) -> DataFrame:
    """Latest delivery of each trip: one row per ``trip_id``.

    A hash aggregate with ``max_by`` keeps one partial row per trip and map
    task, so repeated deliveries are combined before the shuffle.
    """
    cols = [c for c in TRIP_COLUMNS if c != "trip_id"]
    latest = trips.groupBy("trip_id").agg(F.max_by(F.struct(*cols), "ingested_at").alias("r"))
    return latest.select("trip_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def quarantine_bad_polylines(trips: DataFrame) -> DataFrame:
    """Invalid rows with the reason: ``trip_id, ingested_at, polyline, reason``."""
    return with_parsed(trips).where(F.col("status") == "invalid").select("trip_id", "ingested_at", "polyline", "reason")


def collapse_repeats(cells: DataFrame) -> DataFrame:
    """Reduce runs of equal consecutive cells to one, with each run's length.

    Runs are found inside the row with array functions: a position starts a
    run when its cell differs from the previous one.
    """
    idx = F.expr(
        "filter(sequence(0, size(cells) - 1), i -> i = 0 OR get(cells, i) != get(cells, i - 1))"
    )
    starts = drop_empty_trips(cells).withColumn("_starts", idx)
    return starts.select(
        "trip_id",
        F.transform("_starts", lambda i: F.get(F.col("cells"), i)).alias("cells"),
        F.expr(
            "transform(_starts, (s, k) -> CAST(coalesce(get(_starts, k + 1), size(cells)) - s AS INT))"
        ).alias("runs"),
    )
