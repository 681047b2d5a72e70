"""Distances, jumps and hourly volumes of a few made-up trips, against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from gridtrail.operators import analytics, trips


def test_distance_speed_and_volume(spark):
    north = "[[-8.6,41.0],[-8.6,41.01],[-8.6,41.011]]"
    rows = [(1, 7, north, 0), (2, 7, "[[-8.6,41.0]]", 3599), (3, 8, "[]", 3600), (4, 8, "[[", 3601)]
    table = spark.createDataFrame(rows, "trip_id long, taxi_id long, polyline string, at long").withColumn("start_ts", F.timestamp_seconds("at"))
    parsed = trips.with_parsed(table)
    # One degree of a meridian is 111.195 km long on the grid's sphere.
    got = {r["trip_id"]: tuple(r)[1:] for r in analytics.trip_distance(parsed).collect()}
    assert got == {1: (3, pytest.approx(0.011 * 111.195, rel=1e-5), 30), 2: (1, 0.0, 0)}
    jumps = analytics.gps_jump_points(trips.trip_points(parsed)).collect()
    assert [(r["trip_id"], r["pos"], r["speed_kmh"]) for r in jumps] == [(1, 1, pytest.approx(1.11195 * 240, rel=1e-5))]
    hours = analytics.hourly_trip_volume(parsed).select(F.unix_seconds("hour_start"), "n_trips", "n_taxis", "n_empty").collect()
    assert {tuple(r) for r in hours} == {(0, 2, 1, 0), (3600, 2, 1, 1)}
