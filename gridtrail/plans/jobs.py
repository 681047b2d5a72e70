"""End-to-end jobs: preprocessing, training, evaluation and incremental upkeep.

The three modes share only written outputs, like separate processes would:

* ``preprocess_job``: raw trips to a sentence CSV folder, a vocabulary JSON
  object, status counts and corpus statistics;
* ``train_job``: sentences to a seeded split (written partitioned by split), a
  fitted context model saved with its vocabulary and parameters;
* ``evaluate_job``: saved model and held-out trips to the four metrics.

Each job writes into its own folder and marks it complete only after every
output is written, so ``run_all_modes`` can resume at the first incomplete
mode after a stop.
"""

from __future__ import annotations

import os
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import MICROS_PER_DAY, utc_date, utc_instant
from ..functions.grid import Grid
from ..operators import analytics, context_model, fix_log, glitches, impute, metrics, sampling, trips, vocab
from ..sources import files
from ..sources.tables import TRIPS_SCHEMA
from . import pipelines as P
from .workspace import materialize

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("n_test", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("weighted_precision", T.DoubleType()),
        T.StructField("weighted_recall", T.DoubleType()),
        T.StructField("weighted_f1", T.DoubleType()),
    ]
)


# -- preprocessing -------------------------------------------------------------


def preprocess_job(spark: SparkSession, raw: DataFrame, out_dir: str, grid: Grid = Grid()) -> DataFrame:
    """Raw trips to ``sentences/`` (CSV), ``vocab/``, ``vocab.json``, ``status_counts/`` and ``stats/``.

    Polylines are parsed and indexed once into ``cells/`` (Parquet); every
    other output reads that table, so the expensive parse runs a single time.
    Returns the sentences as written.
    """
    files.mark_started(spark, out_dir)
    cells_path = os.path.join(out_dir, "cells")
    P.indexed_all(raw, grid).select("trip_id", "status", "n_points", "cells").write.mode("overwrite").parquet(cells_path)
    indexed = spark.read.parquet(cells_path)
    usable = indexed.where(F.col("status") != "invalid").select("trip_id", "cells")

    files.write_sentences_csv(trips.cell_sequences(usable), os.path.join(out_dir, "sentences"))
    files.write_vocab(P.cell_vocabulary(usable), os.path.join(out_dir, "vocab"))
    files.write_vocab_json(spark.read.parquet(os.path.join(out_dir, "vocab")), os.path.join(out_dir, "vocab.json"))
    status = indexed.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))
    files.write_json_rows(status, os.path.join(out_dir, "status_counts"))
    corpus = analytics.corpus_stats(indexed)
    lengths = analytics.length_stats(usable).select(
        F.col("n_trips").alias("n_nonempty"), "avg_length", "max_length", "min_length"
    )
    stats = corpus.unionByName(lengths, allowMissingColumns=True)
    files.write_json_rows(stats.agg(*[F.max(c).alias(c) for c in stats.columns]), os.path.join(out_dir, "stats"))
    files.mark_done(spark, out_dir)
    return files.read_sentences_csv(spark, os.path.join(out_dir, "sentences"))


# -- training -------------------------------------------------------------------


def train_job(
    spark: SparkSession,
    sentences: DataFrame,
    out_dir: str,
    vocabulary: DataFrame | None = None,
    seed: int = 42,
    max_len: int = P.TRAIN_MAX_LEN,
    max_gap: int = 1,
    grid: Grid = Grid(),
) -> DataFrame:
    """Sentences (``trip_id, sentence``) to ``holdout/``, ``model/`` and ``split_sizes/``.

    The vocabulary is built over all sentences before the split unless one is
    given.  All splits are written partitioned by ``split``; the model is fit
    on the train partition read back, so training and evaluation see exactly
    the persisted trips.  ``grid``, which made the cells, is saved with the
    model.  Returns the saved count table.
    """
    files.mark_started(spark, out_dir)
    tokens = sampling.normalize_sentences(sentences, key="trip_id")
    v = vocabulary if vocabulary is not None else P.sentence_vocabulary(tokens)
    if "n" not in v.columns:
        v = v.withColumn("n", F.lit(None).cast("bigint"))
    holdout = os.path.join(out_dir, "holdout")
    splits = sampling.split_trips(tokens, seed)
    files.write_splits(sampling.join_splits(tokens, splits), holdout)
    files.write_json_rows(sampling.split_sizes(spark.read.parquet(holdout).select("trip_id", "split").distinct()), os.path.join(out_dir, "split_sizes"))

    train = files.read_split(spark, holdout, "train").select("trip_id", F.slice("tokens", 1, max_len).alias("tokens"))
    model = context_model.fit_on_tokens(train, v, max_gap)
    params = {"max_len": max_len, "max_gap": max_gap, "split_seed": seed, **asdict(grid)}
    files.save_model(model, v, params, os.path.join(out_dir, "model"))
    files.mark_done(spark, out_dir)
    counts, _, _ = files.load_model(spark, os.path.join(out_dir, "model"))
    return counts


# -- evaluation -----------------------------------------------------------------


def evaluate_job(
    spark: SparkSession,
    train_dir: str,
    out_dir: str,
    split: str = "test",
    seed: int = 0,
    max_len: int = P.EVAL_MAX_LEN,
) -> DataFrame:
    """Saved model and held-out split to one metrics row, written to ``metrics/``."""
    files.mark_started(spark, out_dir)
    model, v, _ = files.load_model(spark, os.path.join(train_dir, "model"))
    held = files.read_split(spark, os.path.join(train_dir, "holdout"), split)
    masks = sampling.mask_one_cell(held.select("trip_id", "tokens"), seed, max_len)
    pairs = P.prediction_pairs(masks, model, v)
    result = metrics.evaluation_metrics(metrics.class_counts(pairs))
    files.write_json_rows(result, os.path.join(out_dir, "metrics"))
    files.mark_done(spark, out_dir)
    return read_metrics(spark, out_dir)


def read_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).json(os.path.join(out_dir, "metrics"))


def run_all_modes(spark: SparkSession, raw: DataFrame, work_dir: str, grid: Grid = Grid()) -> DataFrame:
    """Preprocess, train and evaluate in order, skipping modes already complete.

    Training reads the sentence folder and the vocabulary table written by
    preprocessing; evaluation reads what training saved.
    """
    pre, tr, ev = (os.path.join(work_dir, m) for m in ("preprocess", "train", "evaluate"))
    # Outputs made from an earlier run of a mode no longer count once it runs again.
    if not files.is_done(spark, pre):
        files.mark_started(spark, tr)
        preprocess_job(spark, raw, pre, grid)
    if not files.is_done(spark, tr):
        files.mark_started(spark, ev)
        sentences = files.read_sentences_csv(spark, os.path.join(pre, "sentences")).withColumnRenamed("sequence", "sentence")
        train_job(spark, sentences, tr, vocabulary=spark.read.parquet(os.path.join(pre, "vocab")), grid=grid)
    if not files.is_done(spark, ev):
        evaluate_job(spark, tr, ev)
    return read_metrics(spark, ev)


# -- filling trips with a saved model ------------------------------------------------


def train_fill_model(spark: SparkSession, raw: DataFrame, model_dir: str, max_gap: int = 3, grid: Grid = Grid()) -> None:
    """Fit a gap-filling model on all archived trips and save it with its vocabulary, grid and ``max_gap``."""
    files.mark_started(spark, model_dir)
    path = os.path.join(model_dir, "cells")
    trips.drop_empty_trips(trips.index_cells(trips.dedupe_trip_deliveries(raw), grid)).write.mode("overwrite").parquet(path)
    cells = spark.read.parquet(path)
    vocabulary = materialize(P.cell_vocabulary(cells))
    files.save_model(context_model.fit_on_tokens(cells, vocabulary, max_gap, "cells"), vocabulary, {"max_gap": max_gap, **asdict(grid)}, model_dir)
    files.mark_done(spark, model_dir)


def fill_trips(spark: SparkSession, fixes: DataFrame, model_dir: str, out: str) -> DataFrame:
    """Fill the gaps of sparse trips (``trip_id, pos, lon, lat``) with a saved model and write them to ``out``.

    Nothing is fitted here: the counts, the grid and the longest gap to fill come from ``model_dir``.
    """
    model, vocabulary, params = files.load_model(spark, model_dir)
    grid = Grid(params["res"], params["lat0"])
    impute.impute_gaps(fixes, model, vocabulary, params["max_gap"], grid).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _polylines(points: DataFrame) -> DataFrame:
    """The points of each trip as an archive's text, and whether positions are missing: ``trip_id, polyline, _open``."""
    in_order = points.groupBy("trip_id").agg(F.array_sort(F.collect_list(F.struct("pos", "lon", "lat"))).alias("p"))
    # Coordinates are written in full, so observed points come back unchanged.
    text = F.to_json(F.transform("p", lambda x: F.array(x["lon"], x["lat"])))
    return in_order.select("trip_id", text.alias("polyline"), (F.element_at("p", -1)["pos"] >= F.size("p")).alias("_open"))


def repair_trips(spark: SparkSession, raw: DataFrame, model_dir: str, out: str, max_kmh: float = 200.0) -> DataFrame:
    """Replace GPS glitches in archived trips by points that a saved model predicts.

    Writes the repaired points to ``out/points`` (``trip_id, pos, lon, lat,
    source``) and the trips themselves to ``out/trips``, in the form that
    :func:`preprocess_job` reads.  A trip in which a longer run of glitches
    stays open is marked as incomplete there.  Returns the points.
    """
    latest = trips.dedupe_trip_deliveries(raw)
    points = trips.with_parsed(latest).where(F.col("status") == "ok").select("trip_id", F.posexplode("points").alias("pos", "p"))
    # Parsed once: the points are kept as they are and also searched for gaps.
    kept = materialize(glitches.without_glitches(points.select("trip_id", "pos", "p.lon", "p.lat"), max_kmh))
    repaired = fill_trips(spark, kept, model_dir, os.path.join(out, "points"))
    written = latest.drop("polyline").join(_polylines(repaired), "trip_id")
    written = written.withColumn("missing_data", F.col("missing_data") | F.col("_open")).select(*trips.TRIP_COLUMNS)
    written.write.mode("overwrite").parquet(os.path.join(out, "trips"))
    return repaired


def import_fix_log(spark: SparkSession, pings: DataFrame, model_dir: str, out: str) -> DataFrame:
    """Turn a GPS log without trips into filled trips, with a saved model.

    ``pings`` holds one row per message.  Writes the kept and filled points to
    ``out/points`` and the trips to ``out/trips``, in the form that
    :func:`preprocess_job` reads; one with a longer gap is marked as
    incomplete there.  Returns ``trip_key, taxi_id, pos, lon, lat, source``.
    """
    path = os.path.join(out, "fixes")
    fix_log.trips_from_log(pings).write.mode("overwrite").parquet(path)
    fixes = spark.read.parquet(path)
    points = fill_trips(spark, fixes.select(F.col("trip_key").alias("trip_id"), "pos", "lon", "lat"), model_dir, os.path.join(out, "points"))
    trip = fixes.where("pos = 0").select(F.col("trip_key").alias("trip_id"), "taxi_id", F.col("started").alias("start_ts"))
    known = trip.join(_polylines(points), "trip_id").withColumnRenamed("_open", "missing_data").withColumn("ingested_at", F.col("start_ts"))
    written = known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIPS_SCHEMA])
    written.write.mode("overwrite").parquet(os.path.join(out, "trips"))
    return points.join(trip, "trip_id").select(F.col("trip_id").alias("trip_key"), "taxi_id", "pos", "lon", "lat", "source")


# -- incremental upkeep -----------------------------------------------------------


def merge_trip_deliveries(
    spark: SparkSession, raw: DataFrame, target: str, cutoff: str = "2014-01-01", batch_days: int = 1, compact_after: int | None = 30
) -> DataFrame:
    """Keep a deduplicated trip table current as new deliveries arrive.

    The table is a base snapshot plus one folder per merged batch
    (merge-on-read): ``base/`` holds the latest delivery per trip ingested
    before ``cutoff``; later rows are grouped into ``batch_days`` batches by
    ``ingested_at`` and each batch lands in ``deltas/batch=N``, rewritten whole
    when rerun, so merging a batch twice changes nothing.  The last merged
    batch is recorded in ``progress/``; a later run rewrites that batch and
    those after it.  ``raw`` is the whole archive.
    Reading applies the merge rule: per trip, the latest ``ingested_at`` wins.
    Once ``compact_after`` batches have piled up since the last snapshot, the
    merged table is compacted (see :func:`compact_merged_trips`).
    """
    base = os.path.join(target, "base")
    cut = utc_instant(cutoff)
    if not files.is_done(spark, base):
        trips.dedupe_trip_deliveries(raw.where(F.col("ingested_at") < cut)).write.mode("overwrite").parquet(base)
        files.mark_done(spark, base)
    width = batch_days * MICROS_PER_DAY
    later = raw.where(F.col("ingested_at") >= cut).withColumn(
        "batch", F.floor((F.unix_micros("ingested_at") - F.unix_micros(cut)) / F.lit(width)).cast("int")
    )
    last = last_merged_batch(spark, target)
    # More rows of the last merged batch may have arrived since.
    pending = later.where(F.col("batch") >= last)
    per_batch = pending.groupBy("batch", "trip_id").agg(F.max_by(F.struct(*[c for c in trips.TRIP_COLUMNS if c != "trip_id"]), "ingested_at").alias("r"))
    rows = per_batch.select("batch", "trip_id", *[F.col(f"r.{c}").alias(c) for c in trips.TRIP_COLUMNS if c != "trip_id"])
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(os.path.join(target, "deltas"))
    )
    top = rows.agg(F.max("batch")).first()[0]
    if top is not None:
        spark.createDataFrame([(int(top),)], "last_batch int").coalesce(1).write.mode("overwrite").json(os.path.join(target, "progress"))
    if compact_after is not None:
        _, through, _ = latest_snapshot(spark, target)
        if last_merged_batch(spark, target) - through >= compact_after:
            compact_merged_trips(spark, target)
    return read_merged_trips(spark, target)


def latest_snapshot(spark: SparkSession, target: str) -> tuple[str, int, int]:
    """``(path, last batch included, version)`` of the newest complete snapshot.

    The initial base is version 0 and includes no batch.
    """
    path = os.path.join(target, "compactions")
    rows = spark.read.schema("version int, through_batch int, snapshot string").json(path).collect() if files.exists(spark, path) else []
    done = [r for r in rows if files.is_done(spark, r["snapshot"])]
    if not done:
        return os.path.join(target, "base"), -1, 0
    best = max(done, key=lambda r: r["version"])
    return best["snapshot"], int(best["through_batch"]), int(best["version"])


def compact_merged_trips(spark: SparkSession, target: str) -> None:
    """Write the merged table as a new snapshot that later reads start from.

    Snapshots are versioned folders (``snapshots/version=N``) recorded in
    ``compactions/`` only after they are complete; nothing is deleted, so a
    reader or a failed compaction never sees a half-written table.
    """
    _, through, version = latest_snapshot(spark, target)
    last = last_merged_batch(spark, target)
    if last <= through:
        return
    out = os.path.join(target, "snapshots", f"version={version + 1}")
    read_merged_trips(spark, target).write.mode("overwrite").parquet(out)
    files.mark_done(spark, out)
    record = spark.createDataFrame([(version + 1, last, out)], "version int, through_batch int, snapshot string")
    record.coalesce(1).write.mode("append").json(os.path.join(target, "compactions"))


def last_merged_batch(spark: SparkSession, target: str) -> int:
    path = os.path.join(target, "progress")
    if not files.exists(spark, path):
        return -1
    row = spark.read.schema("last_batch int").json(path).first()
    return -1 if row is None or row["last_batch"] is None else int(row["last_batch"])


def read_merged_trips(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: the newest snapshot and later merged batches, latest delivery per trip."""
    snapshot, through, _ = latest_snapshot(spark, target)
    merged = spark.read.parquet(snapshot)
    last = last_merged_batch(spark, target)
    if last >= 0:
        # The snapshot's last batch may have gained rows since.
        deltas = spark.read.parquet(os.path.join(target, "deltas")).where(F.col("batch").between(through, last)).drop("batch")
        merged = merged.unionByName(deltas)
    return trips.dedupe_trip_deliveries(merged)


def extend_vocabulary_job(spark: SparkSession, raw: DataFrame, vocab_dir: str, cutoff: str = "2014-01-01", grid: Grid = Grid()) -> DataFrame:
    """Build the vocabulary of trips started before ``cutoff``, then extend it with later cells.

    Vocabularies are versioned folders ``version=N`` (Parquet tables); the
    newest complete version is the current one, so extending writes a new
    version and never rewrites the folder it reads from.
    """
    version = lambda n: os.path.join(vocab_dir, f"version={n}")

    def save(table: DataFrame, n: int) -> None:
        files.write_vocab(table.select("token", "token_id"), version(n))
        files.mark_done(spark, version(n))

    newest = files.newest_version(spark, vocab_dir)
    if newest < 0:
        newest = 0
        save(P.cell_vocabulary(trips.index_cells(raw.where(F.col("start_ts") < utc_instant(cutoff)), grid)), 0)
    counts = vocab.token_counts(trips.index_cells(raw, grid), "cells")
    save(vocab.extend_vocabulary(spark.read.parquet(version(newest)), counts), newest + 1)
    first = spark.read.parquet(version(0)).select("token", F.lit(False).alias("is_new"))
    return spark.read.parquet(version(newest + 1)).join(first, "token", "left").withColumn("is_new", F.coalesce("is_new", F.lit(True)))


def write_points_by_day(spark: SparkSession, raw: DataFrame, path: str, grid: Grid = Grid()) -> DataFrame:
    """Points of deduplicated ok trips, written partitioned by UTC start day.

    Dynamic partition overwrite replaces only the days present in this write.
    """
    latest = trips.with_parsed(trips.dedupe_trip_deliveries(raw))
    pts = trips.trip_points(latest, grid, keep=("taxi_id", "start_ts"))
    rows = pts.select(
        "trip_id",
        "taxi_id",
        utc_date(F.col("start_ts")).alias("day"),
        "pos",
        F.timestamp_micros(F.unix_micros("start_ts") + F.col("pos").cast("bigint") * F.lit(15_000_000)).alias("ts"),
        "lon",
        "lat",
        "cell",
    )
    # Range-partition by (day, trip) so each task writes few days and each day few files.
    laid_out = rows.repartitionByRange(F.col("day"), F.col("trip_id"))
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.parquet(path).select("trip_id", "taxi_id", "day", "pos", "ts", "lon", "lat", "cell")


def quarantine_trips(spark: SparkSession, raw: DataFrame, out: str, grid: Grid = Grid()) -> DataFrame:
    """Set rows with an invalid polyline aside and go on with the others.

    Rows are parsed once, into ``out/parsed``, apart by status.  The others'
    cells are written to ``out/cells`` for the steps that follow.  Returns the
    invalid rows with the reason: ``trip_id, ingested_at, polyline, reason``.
    """
    path = os.path.join(out, "parsed")
    parsed = P.indexed_all(raw, grid).select("trip_id", "ingested_at", F.when(F.col("status") == "invalid", F.col("polyline")).alias("polyline"), "reason", "cells", "status")
    parsed.write.mode("overwrite").partitionBy("status").parquet(path)
    rows = spark.read.schema(parsed.schema).parquet(path)
    rows.where("status <> 'invalid'").select("trip_id", "cells").write.mode("overwrite").parquet(os.path.join(out, "cells"))
    return rows.where("status = 'invalid'").select("trip_id", "ingested_at", "polyline", "reason")
