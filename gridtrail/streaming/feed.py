"""Structured Streaming jobs over the live GPS feed.

Each job reads the feed with ``readStream`` (declared schema), processes
every micro-batch with ``foreachBatch`` and writes the batch's result into
its own partition ``batch_id=N`` of an output table.  A rerun of a batch
after a failure overwrites that partition, so with the checkpoint the sink
is exactly-once: no message is lost or written twice.  Tables are
merge-on-read: readers combine all batch partitions with the job's rule
(earliest copy per message, all fixes per trip),
so per-trip and per-message state lives in the table, not in executor
memory, and survives restarts.  Once enough batches pile up, a table is
folded into a versioned snapshot that later reads start from.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import MICROS_PER_HOUR, valid_coordinates
from ..functions.grid import Grid
from ..sources import files
from ..sources.tables import PINGS_SCHEMA

FIX_COLUMNS = ["msg_id", "taxi_id", "trip_id", "seq", "event_ts", "received_at", "lon", "lat", "valid"]


def read_feed(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files in ``folder`` matching ``glob``."""
    reader = spark.readStream.schema(PINGS_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, per_batch: Callable[[DataFrame], DataFrame], table: str, checkpoint: str) -> None:
    """Run ``stream`` over all available input, writing each batch's result to ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = per_batch(batch)
        out.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    if not files.exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[str | None, int, int]:
    """``(path, last batch included, version)`` of the newest complete snapshot of ``table``."""
    path = table + "_compactions"
    rows = spark.read.schema("version int, through_batch int, snapshot string").json(path).collect() if files.exists(spark, path) else []
    done = [r for r in rows if files.is_done(spark, r["snapshot"])]
    if not done:
        return None, -1, 0
    best = max(done, key=lambda r: r["version"])
    return best["snapshot"], int(best["through_batch"]), int(best["version"])


def _read_parts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Batch parts of ``table`` (``schema`` ends with ``batch_id int``), starting from the newest snapshot."""
    snapshot, through, _ = _latest_snapshot(spark, table)
    parts = _read_batches(spark, table, schema).where(F.col("batch_id") > through).drop("batch_id")
    if snapshot is None:
        return parts
    part_schema = schema.rsplit(",", 1)[0]
    return spark.read.schema(part_schema).parquet(snapshot).unionByName(parts)


def compact_table(spark: SparkSession, table: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Fold all batch parts of ``table`` into a new versioned snapshot.

    ``merge`` maps parts to parts of the same schema (one row per key), so a
    snapshot is itself a valid part.  The snapshot is recorded only after it
    is complete, and nothing is deleted.
    """
    _, through, version = _latest_snapshot(spark, table)
    last = _read_batches(spark, table, schema).agg(F.max("batch_id")).first()[0]
    if last is None or last <= through:
        return
    out = os.path.join(table + "_snapshots", f"version={version + 1}")
    merge(_read_parts(spark, table, schema)).write.mode("overwrite").parquet(out)
    files.mark_done(spark, out)
    record = spark.createDataFrame([(version + 1, int(last), out)], "version int, through_batch int, snapshot string")
    record.coalesce(1).write.mode("append").json(table + "_compactions")


def _pending_batches(spark: SparkSession, table: str, schema: str) -> int:
    _, through, _ = _latest_snapshot(spark, table)
    return _read_batches(spark, table, schema).where(F.col("batch_id") > through).select("batch_id").distinct().count()


# -- ingest: one clean row per message ---------------------------------------------


def clean_fixes(batch: DataFrame) -> DataFrame:
    """Within a batch: earliest copy of each message, with a ``valid`` flag."""
    cols = [c for c in FIX_COLUMNS if c not in ("msg_id", "valid")]
    first = batch.groupBy("msg_id").agg(F.min_by(F.struct(*cols), "received_at").alias("r"))
    rows = first.select("msg_id", *[F.col(f"r.{c}").alias(c) for c in cols])
    return rows.withColumn("valid", valid_coordinates(F.col("lon"), F.col("lat")))


FIXES_SCHEMA = (
    "msg_id bigint, taxi_id bigint, trip_id bigint, seq int, event_ts timestamp, received_at timestamp, lon double, lat double, valid boolean"
)


#: Batches kept as separate parts before a table is folded into a snapshot.
COMPACT_AFTER = 50


def merge_fix_parts(parts: DataFrame) -> DataFrame:
    return clean_fixes(parts.drop("valid")).select(*FIX_COLUMNS)


def ingest_pings_stream(spark: SparkSession, feed: DataFrame, out_dir: str, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Append the feed's messages to ``out_dir/fixes``; return one row per message.

    Redeliveries inside a batch are dropped in the batch; those spread over
    batches are dropped when the table is read (earliest ``received_at``).
    """
    table = os.path.join(out_dir, "fixes")
    _run(feed, clean_fixes, table, os.path.join(out_dir, "_checkpoint_fixes"))
    if _pending_batches(spark, table, FIXES_SCHEMA + ", batch_id int") >= compact_after:
        compact_table(spark, table, FIXES_SCHEMA + ", batch_id int", merge_fix_parts)
    return read_fixes(spark, out_dir)


def read_fixes(spark: SparkSession, out_dir: str) -> DataFrame:
    return merge_fix_parts(_read_parts(spark, os.path.join(out_dir, "fixes"), FIXES_SCHEMA + ", batch_id int"))


# -- per-trip cell sequences ---------------------------------------------------------


TRIP_PARTS_SCHEMA = "trip_id bigint, fixes array<struct<seq:int,msg_id:bigint,taxi_id:bigint,cell:string>>, batch_id int"


def stream_trip_cells(spark: SparkSession, feed: DataFrame, out_dir: str, grid: Grid = Grid()) -> DataFrame:
    """Keep each trip's ordered cell sequence as fixes arrive.

    Each batch stores, per trip, the batch's valid fixes as ``(seq, msg_id,
    taxi_id, cell)``; reading merges a trip's parts, drops repeated messages,
    and orders by ``seq``, so late fixes land in place.  Fixes without ``seq``
    come last.
    """

    def per_batch(batch: DataFrame) -> DataFrame:
        fixes = clean_fixes(batch).where(F.col("valid") & F.col("trip_id").isNotNull())
        item = F.struct("seq", "msg_id", "taxi_id", grid.token(F.col("lon"), F.col("lat")).alias("cell"))
        return fixes.groupBy("trip_id").agg(F.collect_list(item).alias("fixes"))

    table = os.path.join(out_dir, "trip_parts")
    _run(feed, per_batch, table, os.path.join(out_dir, "_checkpoint_trip_parts"))
    if _pending_batches(spark, table, TRIP_PARTS_SCHEMA) >= COMPACT_AFTER:
        compact_table(spark, table, TRIP_PARTS_SCHEMA, merge_trip_parts)
    return read_trip_cells(spark, out_dir)


def merge_trip_parts(parts: DataFrame) -> DataFrame:
    # A message may repeat across batches; array_distinct drops exact repeats of (seq, msg_id, taxi, cell).
    return parts.groupBy("trip_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("fixes")))).alias("fixes"))


def read_trip_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_parts(spark, os.path.join(out_dir, "trip_parts"), TRIP_PARTS_SCHEMA)
    in_order = F.concat(F.filter("fixes", lambda x: x["seq"].isNotNull()), F.filter("fixes", lambda x: x["seq"].isNull()))
    per_trip = merge_trip_parts(parts).select("trip_id", in_order.alias("f"))
    seqs = F.array_compact(F.array_distinct(F.transform("f", lambda x: x["seq"])))
    gaps = F.expr("transform(sequence(1, greatest(size(_s) - 1, 1)), i -> IF(i < size(_s), get(_s, i) - get(_s, i - 1) - 1, 0))")
    return per_trip.withColumn("_s", seqs).select(
        "trip_id",
        F.get(F.col("f"), 0)["taxi_id"].alias("taxi_id"),
        F.size("f").cast("int").alias("n_fixes"),
        F.transform("f", lambda x: x["cell"]).alias("cells"),
        F.coalesce(F.array_max(gaps), F.lit(0)).cast("int").alias("max_gap"),
    )


# -- windowed counts with a lateness bound --------------------------------------------


def stream_cell_counts_windowed(
    spark: SparkSession, feed: DataFrame, out_dir: str, window_minutes: int = 15, allowed_delay_hours: int = 2, grid: Grid = Grid()
) -> DataFrame:
    """Valid fixes per (event-time window, cell), with distinct taxis.

    The feed is ingested into ``out_dir/fixes``, one row per message, and the
    counts are taken from that table.  A fix counts if it arrived at most
    ``allowed_delay_hours`` after its window closed, whatever the order in
    which the feed's files are read.
    """
    width = window_minutes * 60 * 1_000_000
    start = F.floor(F.unix_micros("event_ts") / F.lit(width)) * F.lit(width)
    fixes = ingest_pings_stream(spark, feed, out_dir).where("valid").withColumn("_start", start)
    in_time = F.unix_micros("received_at") <= F.col("_start") + F.lit(width + allowed_delay_hours * MICROS_PER_HOUR)
    cell = grid.token(F.col("lon"), F.col("lat")).alias("cell")
    return (
        fixes.where(in_time)
        .groupBy(F.timestamp_micros("_start").alias("window_start"), cell)
        .agg(F.count("*").alias("n_fixes"), F.count_distinct("taxi_id").alias("n_taxis"))
    )
