"""Plan checks: queries stay in the JVM and avoid all-pairs joins."""

import os

import pytest

from gridtrail.operators import drift, long_context, sampling, trips
from gridtrail.plans import jobs
from gridtrail.plans import queries as Q
from gridtrail.sources.files import MODEL_SCHEMA

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_long_context_counts_are_not_broadcast(spark):
    masks = spark.createDataFrame([(1, ["a", "[MASK]", "b"], 1)], "trip_id long, masked array<string>, mask_pos int")
    counts = spark.createDataFrame([(1, "a |", "c", 2), (0, "", "c", 2)], "length int, context string, token string, n long")
    plan = _plan(long_context.fill_from_long_contexts(masks, counts))
    assert "SortMergeJoin [length#" in plan and "BroadcastHashJoin [length#" not in plan


def test_splitting_does_not_broadcast_the_corpus(spark):
    tokens = spark.createDataFrame([(1, ["a", "b"]), (2, ["c"])], "trip_id long, tokens array<string>")
    splits = spark.createDataFrame([(1, "train"), (2, "test")], "trip_id long, split string")
    joined = sampling.join_splits(tokens, splits)
    assert "SortMergeJoin" in _plan(joined) and "BroadcastHashJoin" not in _plan(joined)
    assert sorted(joined.collect()) == [(1, ["a", "b"], "train"), (2, ["c"], "test")]


def test_filters_do_not_work_out_cells_again(spark):
    raw = spark.createDataFrame([(1, "[[-8.6,41.1]]"), (2, "[]")], "trip_id long, polyline string")
    kept = trips.drop_empty_trips(trips.index_cells(raw))
    filters = [line for line in _plan(kept).splitlines() if "Filter" in line]
    assert filters and not any("transform(" in line for line in filters)
    assert [r["trip_id"] for r in kept.collect()] == [1]


def test_model_fit_counts_equal_fixes_before_judging_them(spark):
    fixes = spark.sql("SELECT 1L trip_id, CAST(id AS INT) seq, timestamp'2024-01-01' event_ts, -8.6D lon, 41.1D lat FROM range(5)")
    vocabulary = spark.createDataFrame([("[UNK]", 1)], "token string, token_id int")
    report = drift.daily_model_fit(fixes, spark.createDataFrame([], MODEL_SCHEMA), vocabulary)
    assert "Window" not in _plan(report)
    row = report.first()
    assert (row["n_fixes"], row["unknown_share"], row["n_scored"], row["accuracy"]) == (5, 1.0, 3, 0.0)


def test_repair_parses_trips_once(spark, data_root, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs, "fill_trips", lambda spark, fixes, *rest: seen.append(_plan(fixes)) or fixes.selectExpr("*", "'observed' AS source"))
    jobs.repair_trips(spark, Q.read_trips(spark, os.path.join(data_root, "sf0.001")), "unused", scratch)
    assert "from_json" not in seen[0] and "ExistingRDD" in seen[0]


def test_split_read_prunes_partitions(spark, data_root, scratch):
    from gridtrail.sources import files

    tokens = Q.normalize_sentences(spark, os.path.join(data_root, "sf0.001"))
    splits = Q.split_trips(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch, "holdout")
    files.write_splits(tokens.join(splits, "trip_id"), path)
    plan = _plan(files.read_split(spark, path, "test"))
    assert "PartitionFilters: [isnotnull(split" in plan and "(split#" in plan
