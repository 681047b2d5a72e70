"""Keep a saved context model up to date as trips are delivered, without fitting on the whole archive again.

A model folder holds one subfolder for each version::

    version=N/      counts, vocabulary and parameters, as ``sources.files.save_model`` writes them
    deliveries/version=N/   the trips that version N counted: key, time of delivery, cells

A refresh compares each delivered trip with the delivery that the model has
counted.  If the new one is later, its contexts are added and those of the old
one are taken away.  So a delivery that comes twice, or a batch that is counted
again after a stop, changes nothing.  A version is used only once it is
complete, and earlier versions stay as they are.
"""

from __future__ import annotations

import os
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import utc_instant
from ..functions.grid import Grid
from ..operators import context_model, trips, vocab
from ..sources import files
from . import pipelines as P
from .workspace import materialize

DELIVERIES = "trip_id bigint, ingested_at timestamp, cells array<string>, replaces int, version int"


def version_dir(model_dir: str, version: int) -> str:
    return os.path.join(model_dir, f"version={version}")


def load_latest(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame, dict]:
    """``(counts, vocabulary, parameters)`` of the newest complete version."""
    return files.load_model(spark, version_dir(model_dir, files.newest_version(spark, model_dir)))


def _counted(spark: SparkSession, model_dir: str, through: int) -> DataFrame:
    """All deliveries that versions up to ``through`` have counted."""
    path = os.path.join(model_dir, "deliveries")
    if through < 0:
        return spark.createDataFrame([], DELIVERIES)
    return spark.read.schema(DELIVERIES).parquet(path).where(F.col("version") <= through)


def _newer_deliveries(delivered: DataFrame, counted: DataFrame, grid: Grid) -> DataFrame:
    """The latest delivery of each trip, where the model has not counted it yet, with the version that counted an earlier one."""
    latest = trips.dedupe_trip_deliveries(delivered).select("trip_id", "ingested_at", "polyline")
    known = (
        counted.join(latest.select("trip_id"), "trip_id", "left_semi")
        .groupBy("trip_id")
        .agg(F.max("ingested_at").alias("_known"), F.max_by("version", "ingested_at").alias("replaces"))
    )
    newer = latest.join(known, "trip_id", "left").where(F.col("_known").isNull() | (F.col("ingested_at") > F.col("_known")))
    # An invalid polyline counts for nothing, but it still replaces what the trip had before.
    cells = F.coalesce("cells", F.array().cast("array<string>")).alias("cells")
    return P.indexed_all(newer, grid).select("trip_id", "ingested_at", cells, "replaces")


def refresh_model(spark: SparkSession, delivered: DataFrame, model_dir: str, max_gap: int = 1, grid: Grid = Grid()) -> bool:
    """Count ``delivered`` trips into the model in ``model_dir``, or start one there; whether anything was new.

    ``delivered`` holds rows of the trips table, in any order and with any
    overlap with rows that were counted before.  Per trip only the latest
    delivery counts.  Cells seen for the first time get ids after all others;
    no id ever changes.  An existing model's grid and ``max_gap`` are kept.
    """
    old = files.newest_version(spark, model_dir)
    if old >= 0:
        counts, vocabulary, params = load_latest(spark, model_dir)
        grid, max_gap = Grid(params["res"], params["lat0"]), params["max_gap"]
    else:
        counts, vocabulary = spark.createDataFrame([], files.MODEL_SCHEMA), vocab.reserved_rows(spark)
        params = {"max_gap": max_gap, "counted_through": None, **asdict(grid)}
    new = old + 1
    target = version_dir(model_dir, new)
    files.mark_started(spark, target)

    counted = _counted(spark, model_dir, old)
    path = os.path.join(model_dir, "deliveries", f"version={new}")
    _newer_deliveries(delivered, counted, grid).write.mode("overwrite").parquet(path)
    fresh = spark.read.schema(DELIVERIES.rsplit(",", 1)[0]).parquet(path)
    through = fresh.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    if through is None and old >= 0:
        return False

    # The version is a partition of the counted deliveries, so only folders that hold a replaced one are read.
    replaced = fresh.where("replaces IS NOT NULL").select("trip_id", F.col("replaces").alias("version"))
    before = counted.join(replaced, ["trip_id", "version"], "left_semi").select("cells", F.lit(-1).alias("weight"))
    both = fresh.select("cells", F.lit(1).alias("weight")).unionByName(before)
    changes = context_model.count_contexts(both, "cells", context_model.CLS_TOKEN, context_model.SEP_TOKEN, context_model.UNUSED, max_gap, F.col("weight"))
    changes = materialize(changes.where("n <> 0"))

    visits = changes.where("level = 3").select(F.col("target").alias("token"), F.col("n").alias("change"))
    grown = vocab.extend_vocabulary(vocabulary, visits.withColumnRenamed("change", "n")).drop("is_new")
    known = grown.join(vocabulary.select("token", "n"), "token", "left").join(visits, "token", "left")
    visited = F.when(F.col("n").isNotNull() | F.col("change").isNotNull(), F.coalesce("n", F.lit(0)) + F.coalesce("change", F.lit(0)))
    vocabulary = materialize(known.select("token", "token_id", visited.cast("bigint").alias("n")))

    keys = [c for c in context_model.MODEL_COLUMNS if c != "n"]
    merged = counts.unionByName(context_model.contexts_to_ids(changes, vocabulary)).groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")
    params["counted_through"] = max(through or 0, params["counted_through"] or 0)
    files.save_model(merged, vocabulary, params, target)
    files.mark_done(spark, target)
    return True


def refresh_from_archive(spark: SparkSession, archive: DataFrame, model_dir: str, start: str = "2014-01-01", max_gap: int = 1, grid: Grid = Grid()) -> DataFrame:
    """Bring the model in ``model_dir`` up to date with a growing archive of deliveries.

    The first run saves a model of what was delivered before ``start``.  Every
    run then counts the deliveries since the last one it has counted, which
    the filter on ``ingested_at`` leaves to the scan.  Returns the counts with
    their tokens: ``level, left, dl, right, dr, token, n``.
    """
    if files.newest_version(spark, model_dir) < 0:
        refresh_model(spark, archive.where(F.col("ingested_at") < utc_instant(start)), model_dir, max_gap, grid)
    _, _, params = load_latest(spark, model_dir)
    refresh_model(spark, archive.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(params["counted_through"]))), model_dir)
    counts, vocabulary, _ = load_latest(spark, model_dir)
    return context_model.contexts_to_tokens(counts, vocabulary)
