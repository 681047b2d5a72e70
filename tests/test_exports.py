"""Exports without keys, heavy hitters and copied trips."""

import csv
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from gridtrail.operators import sketches, trips
from gridtrail.plans import queries
from gridtrail.sources.tables import read_polyline_csv


def test_polylines_alone_get_keys_and_cells(spark, scratch):
    # Polylines made up for the test, broken ones among them.
    texts = ["[[-8.6,41.1],[-8.5,41.2]]", " [[-8.6, 41.1]]\n", "", "", "[[-8.6,41.1],[-8.5,41.2]]", 'a "quoted", text']
    for name, rows in (("one.csv", texts[:3]), ("two.csv", texts[3:])):
        with open(os.path.join(scratch, name), "w", newline="") as out:
            csv.writer(out, quoting=csv.QUOTE_ALL).writerows([["id", "Polyline"], *([i, t] for i, t in enumerate(rows))])
    rows = trips.index_keyless_trips(read_polyline_csv(spark, scratch), block=1).collect()
    key = lambda text, n: f"{hashlib.md5(text.encode()).hexdigest()}:{n}"
    assert {r["trip_key"]: r["polyline"] for r in rows} == {key(t, texts[:i].count(t) + 1): t or None for i, t in enumerate(texts)}
    assert {r["status"] for r in rows if not r["polyline"]} == {"invalid"}
    assert len(rows) == len(texts)
    with pytest.raises(ValueError):
        read_polyline_csv(spark, scratch, "route")


def test_axis_order(spark):
    cells = lambda text, order: trips.index_keyless_trips(spark.createDataFrame([(text,)], "polyline string"), axis_order=order).first()["cells"]
    assert cells("[[-98.6,41.1],[-8.5,41.2]]", "lonlat") == cells("[[41.1,-98.6],[41.2,-8.5]]", "latlon") != None


def test_heavy_hitters(spark):
    # Item i has i copies, 45,150 in all; 0.6 percent of them are 270.9.
    items = spark.range(1, 301).select(F.explode(F.sequence(F.lit(1), F.col("id").cast("int"))), F.col("id").cast("string").alias("cell"))
    found = {r["item"]: r["approx_n"] for r in sketches.heavy_hitters(items, "cell", phi=0.006).collect()}
    assert found == {str(i): i for i in range(271, 301)}


def test_copied_trips_add_up_to_all_test_trips(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    groups = {r["trip_group"]: r for r in queries.copied_trip_leakage(spark, data).collect()}
    whole = queries.evaluation_metrics(spark, data).first()
    assert set(groups) == {"copied", "unseen"}
    assert sum(r["n_test"] for r in groups.values()) == whole["n_test"]
    assert sum(r["n_correct"] for r in groups.values()) == pytest.approx(whole["accuracy"] * whole["n_test"])
