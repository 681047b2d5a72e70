"""Trips found in a log without trip numbers, against a search over all pairs."""

import math
import os
import random

from pyspark.sql import functions as F

from gridtrail.functions.grid import EARTH_RADIUS_M
from gridtrail.plans import jobs
from gridtrail.sources.tables import TRIPS_SCHEMA, read_trips

SCHEMA = "msg_id long, taxi_id long, seconds double, lon double, lat double"


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in fix[3:]] for fix in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1, half)))


def trips_by_hand(rows):
    """``msg_id`` of each kept fix to its trip and position."""
    fixes = sorted((r for r in rows if r[3] is not None and abs(r[4]) <= 90), key=lambda r: (r[2], r[0]))
    before, after = {}, {}
    for j, b in enumerate(fixes):
        for i, a in enumerate(fixes[:j]):
            seconds, apart = b[2] - a[2], metres(a, b)
            if a[1] == b[1] and seconds <= 60 and (apart == 0 if seconds == 0 else apart / seconds * 3.6 <= 200):
                before[j] = min(before.get(j, (math.inf,)), (apart, -i))
                after[i] = min(after.get(i, (math.inf,)), (apart, j))
    first, kept = {}, {}
    for j, b in enumerate(fixes):
        i = -before[j][1] if j in before else None
        first[j] = first[i] if i is not None and after[i][1] == j else j
        start = fixes[first[j]]
        kept.setdefault((start[0], math.floor((b[2] - start[2]) / 15 + 0.5)), b[0])
    return kept


def log_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("event_ts", F.timestamp_micros((F.col("seconds") * 1_000_000).cast("long")))


def made_up_log(seed=3, vehicles=12):
    """Vehicles that share two devices, cross each other's way and fall silent at times."""
    draw, rows = random.Random(seed), []
    for v in range(vehicles):
        lon, lat, at = -8.6 + draw.uniform(-0.02, 0.02), 41.15 + draw.uniform(-0.02, 0.02), draw.uniform(0, 300)
        for _ in range(25):
            speed = draw.choice([0.0002, 0.002, 0.012])
            lon, lat = lon + draw.uniform(-speed, speed), lat + draw.uniform(-speed, speed)
            at += draw.choice([5, 15, 15, 15, 30, 61, 90])
            rows.append((draw.getrandbits(40), v % 2, float(int(at)), lon, lat))
    return rows


def test_imported_trips_are_filled_and_can_be_preprocessed(spark, data_root, scratch):
    model, out = os.path.join(scratch, "model"), os.path.join(scratch, "out")
    jobs.train_fill_model(spark, read_trips(spark, os.path.join(data_root, "sf0.001")), model)
    rows = [(1, 5, 0.0, -8.6, 41.15), (2, 5, 16.0, -8.601, 41.15), (3, 5, 60.0, -8.602, 41.15), (4, 5, 500.0, -8.6, 41.15)]
    got = {(r["trip_key"], r["pos"]): r for r in jobs.import_fix_log(spark, log_of(spark, rows), model, out).collect()}
    assert set(got) == {*((1, i) for i in range(5)), (4, 0)} and {r["taxi_id"] for r in got.values()} == {5}
    assert {k[1] for k, r in got.items() if r["source"] != "observed"} == {2, 3}
    written = spark.read.schema(TRIPS_SCHEMA).parquet(os.path.join(out, "trips"))
    jobs.preprocess_job(spark, written, os.path.join(scratch, "pre"))
    sizes = spark.read.parquet(os.path.join(scratch, "pre", "cells")).select("trip_id", F.size("cells")).collect()
    assert dict(sizes) == {1: 5, 4: 1}
