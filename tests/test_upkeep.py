"""Repeated runs and stored layouts: nothing is lost, and ids stay."""

import os
import shutil

from pyspark.sql import functions as F

from gridtrail.operators import trips
from gridtrail.plans import jobs
from gridtrail.sources.tables import read_trips
from gridtrail.streaming import feed


def test_feed_reads_a_file_and_a_folder_alike(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001", "pings.parquet")
    os.makedirs(os.path.join(scratch, "file"))
    shutil.copy(source, os.path.join(scratch, "file", "pings.parquet"))
    spark.read.parquet(source).repartition(3).write.parquet(os.path.join(scratch, "folder", "pings.parquet"))
    counts = []
    for kind in ("file", "folder"):
        stream = feed.read_feed(spark, os.path.join(scratch, kind, "pings.parque[t]"))
        query = stream.writeStream.format("memory").queryName(f"feed_{kind}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table(f"feed_{kind}").count())
    assert counts == [spark.read.parquet(source).count()] * 2


def test_rows_of_the_last_merged_day_arrive(spark, data_root, scratch):
    raw = read_trips(spark, os.path.join(data_root, "sf0.001")).where(F.col("ingested_at") < "2014-01-20")
    morning = raw.where((F.col("ingested_at") < "2014-01-19 12:00:00"))
    jobs.merge_trip_deliveries(spark, morning, scratch, compact_after=5)
    merged = jobs.merge_trip_deliveries(spark, raw, scratch, compact_after=5)
    assert sorted(merged.collect(), key=repr) == sorted(trips.dedupe_trip_deliveries(raw).select(merged.columns).collect(), key=repr)


def test_ids_stay_over_three_extensions(spark, data_root, scratch):
    raw = read_trips(spark, os.path.join(data_root, "sf0.001"))
    known = {}
    for until in ("2014-02-01", "2014-04-01", "2015-01-01"):
        part = raw.where(F.col("start_ts") < until)
        now = {r["token"]: r["token_id"] for r in jobs.extend_vocabulary_job(spark, part, scratch).collect()}
        assert known.items() <= now.items()
        known = now
