"""Longer contexts, agreement of two grids, and repaired glitches, on small made-up rows."""

import collections
import itertools
import os

import pytest
from pyspark.sql import functions as F

from gridtrail.functions.grid import Grid
from gridtrail.operators import glitches, long_context, parity
from gridtrail.plans import jobs, queries
from gridtrail.sources.tables import TRIPS_SCHEMA, read_trips


def brute_force_fill(trips, masked, at, length):
    """For each side first: counts for every beginning of the path, mixed from the longest to the shortest."""

    def path(cells, i, first):
        sides = [*cells[:i][::-1], "[CLS]"], [*cells[i + 1 :], "[SEP]"]
        zipped = itertools.zip_longest(*(sides if first == "l" else sides[::-1]), fillvalue="")
        return [*itertools.chain.from_iterable(zipped), *[""] * length][:length]

    common = collections.Counter(itertools.chain.from_iterable(trips))
    share = {cell: n / common.total() for cell, n in common.items()}
    seen_cells, chances = set(), []
    for first in "lr":
        counts = collections.defaultdict(collections.Counter)
        for cells in trips:
            for i, cell in enumerate(cells):
                for k in range(1, length + 1):
                    counts[k, *path(cells, i, first)[:k]][cell] += 1
        chance, left_over = collections.Counter(), 1.0
        for k in range(length, 0, -1):
            if seen := counts.get((k, *path(masked, at, first)[:k])):
                below = seen.total() + len(seen)
                for cell, n in seen.items():
                    chance[cell] += left_over * n / below
                left_over *= len(seen) / below
        seen_cells |= set(chance)
        chances.append({cell: chance[cell] + left_over * share[cell] for cell in share})
    likely = {cell: chances[0][cell] * chances[1][cell] / share[cell] for cell in seen_cells}
    return sorted(((cell, x / sum(likely.values())) for cell, x in likely.items()), key=lambda x: (-round(x[1], 12), x[0]))


def test_long_contexts_equal_brute_force(spark):
    trips = [list("abcde"), list("abxde"), list("abxdf"), list("zbcdz"), list("aabb"), ["b"]]
    masks = [(1, list("ab?de"), 2), (2, list("?bc"), 0), (3, list("ab?"), 2), (4, ["?"], 0), (5, list("qq?qq"), 2)]
    rows = spark.createDataFrame([(t,) for t in trips], "tokens array<string>")
    table = spark.createDataFrame(masks, "trip_id long, masked array<string>, mask_pos int")
    for length in (1, 5, 6):
        filled = long_context.fill_from_long_contexts(table, long_context.fit_long_contexts(rows, length), 3, length)
        got = collections.defaultdict(list)
        for r in filled.orderBy("trip_id", "rank").collect():
            got[r["trip_id"]].append((r["token"], pytest.approx(r["score"])))
        assert dict(got) == {i: e for i, m, at in masks if (e := brute_force_fill(trips, m, at, length)[:3])}


def test_longer_contexts_guess_better(spark, data_root):
    rows = {r["mask_group"]: r for r in queries.context_length_gain(spark, os.path.join(data_root, "sf0.1")).collect()}
    assert len(rows) == 2
    hard = rows["differs from both"]
    assert hard["n_test"] > 50 and hard["long_accuracy"] > hard["accuracy"] + 0.05


def test_parity_counts_all_pairs(spark):
    places = [(-8.600, 41.150, "A1"), (-8.6001, 41.1501, "a1"), (-8.6002, 41.150, "b"), (-8.70, 41.20, "b"), (-8.7001, 41.20, "b"), (-8.8, 41.1, "c")]
    odd = [(None, 41.0, "a1"), (float("nan"), 41.0, "a1"), (-8.6, 41.15, None), (-8.6, 95.0, "a1")]
    points = spark.createDataFrame(places + odd, "lon double, lat double, cell_id string")
    cells = [r["c"] for r in points.limit(6).select(Grid(9).token(F.col("lon"), F.col("lat")).alias("c")).collect()]
    pairs = list(itertools.combinations(range(6), 2))
    here = {p for p in pairs if cells[p[0]] == cells[p[1]]}
    there = {p for p in pairs if places[p[0]][2].lower() == places[p[1]][2].lower()}
    row = parity.cell_parity(points, [9]).first()
    assert (row["n_points"], row["n_cells"], row["n_other_cells"]) == (6, len(set(cells)), 3)
    assert row["together_here"] == pytest.approx(len(here & there) / len(here))
    assert row["together_there"] == pytest.approx(len(here & there) / len(there))
    expected = len(here) * len(there) / len(pairs)
    assert row["adjusted_rand"] == pytest.approx((len(here & there) - expected) / ((len(here) + len(there)) / 2 - expected))
    same = points.withColumn("cell_id", Grid(8).token(F.col("lon"), F.col("lat")))
    assert parity.cell_parity(same, [8]).first()["adjusted_rand"] == 1.0


def test_only_points_that_jump_there_and_back_are_glitches(spark):
    near, far = (-8.60, 41.15), (-9.60, 41.15)
    trips = {1: [near, far, near, near], 2: [far, near, near], 3: [near, near, far], 4: [near, far, far, near], 5: [near, far, near, far, near], 6: [near]}
    points = spark.createDataFrame([(t, i, *p) for t, ps in trips.items() for i, p in enumerate(ps)], "trip_id long, pos int, lon double, lat double")
    kept = collections.defaultdict(list)
    for r in glitches.without_glitches(points).orderBy("trip_id", "pos").collect():
        kept[r["trip_id"]].append(r["pos"])
    assert kept == {1: [0, 2, 3], 2: [0, 1, 2], 3: [0, 1, 2], 4: [0, 1, 2, 3], 5: [0, 4], 6: [0]}


def test_repaired_trips_can_be_preprocessed(spark, data_root, scratch):
    raw = read_trips(spark, os.path.join(data_root, "sf0.001"))
    model, out = os.path.join(scratch, "model"), os.path.join(scratch, "out")
    jobs.train_fill_model(spark, raw, model)
    line = lambda lons: "[" + ",".join(f"[{x},41.15]" for x in lons) + "]"
    made_up = [(1, line([-8.6, -8.601, 9.0, -8.602])), (2, line([-8.6123456789, -8.6123456788])), (3, "[]"), (4, line([-8.6, *[0.0, 9.0] * 3, -8.6]))]
    table = spark.createDataFrame(made_up, "trip_id long, polyline string").withColumn("ingested_at", F.current_timestamp()).withColumn("missing_data", F.lit(False))
    archive = table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIPS_SCHEMA])
    rows = {(r["trip_id"], r["pos"]): r for r in jobs.repair_trips(spark, archive, model, out).collect()}
    assert set(rows) == {*((1, i) for i in range(4)), (2, 0), (2, 1), (4, 0), (4, 7)}
    assert rows[1, 2]["source"] != "observed" and -8.61 < rows[1, 2]["lon"] < -8.59
    written = {r["trip_id"]: r for r in spark.read.schema(TRIPS_SCHEMA).parquet(os.path.join(out, "trips")).collect()}
    assert written[2]["polyline"] == made_up[1][1] and not written[1]["missing_data"] and written[4]["missing_data"]
    jobs.preprocess_job(spark, spark.read.schema(TRIPS_SCHEMA).parquet(os.path.join(out, "trips")), os.path.join(scratch, "pre"))
    sizes = spark.read.parquet(os.path.join(scratch, "pre", "cells")).select("trip_id", F.size("cells")).collect()
    assert dict(sizes) == {1: 4, 2: 2, 4: 2}
