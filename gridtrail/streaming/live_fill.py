"""Live trips with their gaps filled, kept current as fixes arrive.

Two streams run one after the other:

* *messages* keeps the earliest received copy of every message.  A late copy
  can show that a message belongs to another trip than was thought, so each
  change is told to all trips that a copy has named;
* *trips* keeps each trip's messages as keyed state.  A trip whose fixes have
  changed is written out whole and its gaps are filled anew with a saved model.

What a trip holds depends only on the messages, not on their order or on how
they were batched.  State and progress are in the checkpoints, so a restart
carries on, and a batch that runs again replaces what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..functions.geo import valid_coordinates
from ..functions.grid import Grid
from ..operators import impute
from ..sources import files

MESSAGES = "trip_id long, msg_id long, received long, seq int, lon double, lat double, held boolean"
TRIPS = "trip_id long, fixes array<struct<pos:int,lon:double,lat:double>>"
FILLED = "trip_id long, pos int, lon double, lat double, source string"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def message_changes(feed: DataFrame) -> DataFrame:
    """For each trip that a message has named: the message's earliest copy, and whether the trip holds it.

    A streaming aggregate: it gives the messages that a batch has changed.
    """
    fix = F.struct("trip_id", "seq", "lon", "lat")
    messages = feed.groupBy("msg_id").agg(F.min_by(fix, "received_at").alias("m"), F.min(F.unix_micros("received_at")).alias("received"), F.collect_set("trip_id").alias("trips"))
    rows = messages.select("msg_id", "received", "m", F.explode("trips").alias("trip_id"))
    held = F.col("m.trip_id").eqNullSafe(F.col("trip_id")) & F.col("m.seq").isNotNull() & valid_coordinates(F.col("m.lon"), F.col("m.lat"))
    return rows.select("trip_id", "msg_id", "received", "m.seq", "m.lon", "m.lat", held.alias("held"))


def held_fixes(messages: dict[int, tuple]) -> list[tuple[int, float, float]]:
    """The fixes of a trip in order: position, longitude, latitude.  Of two messages at a position the smaller id holds."""
    fixes = {}
    for msg_id in sorted(messages, reverse=True):
        _, seq, lon, lat, held = messages[msg_id]
        if held:
            fixes[seq] = (seq, lon, lat)
    return [fixes[seq] for seq in sorted(fixes)]


class TripFixes(StatefulProcessor):
    """Keeps a trip's messages and gives its fixes whenever they have changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("messages", "ids array<long>, received array<long>, seq array<int>, lon array<double>, lat array<double>, held array<boolean>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        kept = self.state.get() if self.state.exists() else None
        messages = {m[0]: m[1:] for m in zip(*kept)} if kept else {}
        before = held_fixes(messages) if kept else None
        for r in rows:
            if r["msg_id"] not in messages or r["received"] < messages[r["msg_id"]][0]:
                messages[r["msg_id"]] = (r["received"], r["seq"], r["lon"], r["lat"], r["held"])
        self.state.update(tuple(map(list, zip(*((i, *m) for i, m in messages.items())))))
        fixes = held_fixes(messages)
        if fixes != before:
            yield Row(trip_id=key[0], fixes=fixes)

    def close(self) -> None:
        pass


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which keyed state needs and which holds more than memory."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)


def _run(spark: SparkSession, stream: DataFrame, sink, checkpoint: str) -> None:
    """Run ``stream`` over all that has arrived; ``sink`` gets the changed rows of each batch."""
    with _keyed_state(spark):
        query = stream.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def fill_live_trips(spark: SparkSession, feed: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Read what has arrived on ``feed`` and bring the filled trips in ``out_dir`` up to date.

    Nothing is fitted: the model, its grid and the longest gap to fill come
    from ``model_dir``.  Returns ``trip_id, pos, lon, lat, source`` of all trips.
    """
    part = lambda name, batch_id: os.path.join(out_dir, name, f"batch_id={batch_id}")
    model, vocabulary, params = files.load_model(spark, model_dir)
    grid = Grid(params["res"], params["lat0"])

    def write_messages(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(part("messages", batch_id))

    def write_trips(batch: DataFrame, batch_id: int) -> None:
        # Written first, so that the state is read and changed once only.
        batch.write.mode("overwrite").parquet(part("trips", batch_id))
        changed = spark.read.schema(TRIPS).parquet(part("trips", batch_id))
        points = changed.select("trip_id", F.inline("fixes"))
        impute.impute_gaps(points, model, vocabulary, params["max_gap"], grid).write.mode("overwrite").parquet(part("filled", batch_id))

    _run(spark, message_changes(feed), write_messages, os.path.join(out_dir, "_checkpoint_messages"))
    if not files.exists(spark, os.path.join(out_dir, "messages")):
        return spark.createDataFrame([], FILLED)
    changes = spark.readStream.schema(MESSAGES).parquet(os.path.join(out_dir, "messages", "batch_id=*"))
    trips = changes.groupBy("trip_id").transformWithState(TripFixes(), TRIPS, "Update", "None")
    _run(spark, trips, write_trips, os.path.join(out_dir, "_checkpoint_trips"))
    return read_filled_trips(spark, out_dir)


def read_filled_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The filled trips as they stand: of each trip, what the last batch that changed it wrote."""
    if not files.exists(spark, os.path.join(out_dir, "filled")):
        return spark.createDataFrame([], FILLED)
    rows = lambda name, schema: spark.read.schema(f"{schema}, batch_id int").parquet(os.path.join(out_dir, name))
    last = rows("trips", "trip_id long").groupBy("trip_id").agg(F.max("batch_id").alias("batch_id"))
    return rows("filled", FILLED).join(last, ["trip_id", "batch_id"], "left_semi").drop("batch_id")
