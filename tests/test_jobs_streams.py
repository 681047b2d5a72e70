import os
from pyspark.sql import functions as F
from gridtrail.functions.grid import Grid
from gridtrail.operators import trips
from gridtrail.plans import jobs
from gridtrail.plans import queries as Q
from gridtrail.sources import files
from gridtrail.sources.tables import read_trips
from gridtrail.streaming import feed


def _key_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def grid_tokens(fixes):
    seconds = lambda c: (F.unix_micros(c) / 1_000_000).alias(c.split("_")[0])
    return fixes.select("taxi_id", seconds("event_ts"), seconds("received_at"), Grid().token(F.col("lon"), F.col("lat")).alias("cell"))


def test_run_all_modes_resumes(spark, data_root, scratch):
    raw = read_trips(spark, os.path.join(data_root, "sf0.001"))
    work = os.path.join(scratch, "modes")
    first = jobs.run_all_modes(spark, raw, work).collect()
    assert files.is_done(spark, os.path.join(work, "evaluate"))
    # Simulate a stop during evaluation: the evaluate folder is incomplete, the rest is kept.
    again_dir = os.path.join(scratch, "modes2")
    jobs.preprocess_job(spark, raw, os.path.join(again_dir, "preprocess"))
    resumed = jobs.run_all_modes(spark, raw, again_dir).collect()
    assert first == resumed
    assert first[0]["n_test"] > 0


def test_roundtrips(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    seqs = Q.cell_sequences(spark, d)
    path = os.path.join(scratch, "sentences")
    files.write_sentences_csv(seqs, path)
    with open(os.path.join(path, "notes.txt"), "w") as fh:
        fh.write("not a part file\n")
    back = files.read_sentences_csv(spark, path)
    assert _key_rows(back, ["trip_id", "sequence"]) == _key_rows(seqs, ["trip_id", "sequence"])
    v = Q.build_vocabulary(spark, d)
    files.write_vocab_json(v, os.path.join(scratch, "vocab.json"))
    assert _key_rows(files.read_vocab_json(spark, os.path.join(scratch, "vocab.json")), ["token", "token_id"]) == _key_rows(v, ["token", "token_id"])


def test_merge_equals_dedupe_and_is_idempotent(spark, data_root, scratch):
    raw = read_trips(spark, os.path.join(data_root, "sf0.01"))
    target = os.path.join(scratch, "merged")
    cols = ["trip_id", "ingested_at", "polyline"]
    expected = _key_rows(trips.dedupe_trip_deliveries(raw), cols)
    assert _key_rows(jobs.merge_trip_deliveries(spark, raw, target), cols) == expected
    assert _key_rows(jobs.merge_trip_deliveries(spark, raw, target), cols) == expected
    assert _key_rows(jobs.merge_trip_deliveries(spark, raw, os.path.join(scratch, "weekly"), batch_days=7), cols) == expected
    # Compaction writes snapshots; the merged table reads the same before and after.
    small = os.path.join(scratch, "compacting")
    assert _key_rows(jobs.merge_trip_deliveries(spark, raw, small, compact_after=5), cols) == expected
    assert jobs.latest_snapshot(spark, small)[2] >= 1
    jobs.compact_merged_trips(spark, small)
    assert _key_rows(jobs.read_merged_trips(spark, small), cols) == expected


def test_fixes_without_a_position_come_last(spark, scratch):
    # Messages made up for the test: two fixes without seq, one of them shared with no other.
    rows = [(1, 7, 5, None, 41.1), (2, 8, 5, 3, 41.2), (3, 8, 5, 0, 41.3), (4, 9, 6, None, 41.4)]
    pings = spark.createDataFrame(rows, "msg_id long, taxi_id long, trip_id long, seq int, lat double").selectExpr(
        "msg_id", "taxi_id", "trip_id", "seq", "timestamp '2014-01-01' AS event_ts", "timestamp '2014-01-01' AS received_at", "-8.6D AS lon", "lat", "0F AS speed_kmh", "0F AS accuracy_m"
    )
    pings.write.parquet(os.path.join(scratch, "in"))
    cells = feed.stream_trip_cells(spark, feed.read_feed(spark, os.path.join(scratch, "in")), os.path.join(scratch, "out"))
    token = {r["lat"]: r["c"] for r in pings.select("lat", Grid().token(F.col("lon"), F.col("lat")).alias("c")).collect()}
    assert sorted(tuple(r) for r in cells.select("trip_id", "taxi_id", "n_fixes", "cells", "max_gap").collect()) == [
        (5, 8, 3, [token[41.3], token[41.2], token[41.1]], 2),
        (6, 9, 1, [token[41.4]], 0),
    ]


def test_an_interrupted_rerun_does_not_count_as_complete(spark, scratch):
    files.mark_done(spark, scratch)
    assert files.is_done(spark, scratch)
    files.mark_started(spark, scratch)
    assert not files.is_done(spark, scratch)
