"""Named queries over a data folder: each takes ``(spark, data_dir)``.

A data folder holds the input tables as ``{name}.parquet`` (``trips``,
``pings``, ``cell_sentences``, ``taxis``, ``stands``).  Each function reads
the tables it needs with their declared schemas and returns a lazy
DataFrame; jobs that must write (round trips, pipelines, streams) write
under the session's shared checkpoint folder (see ``plans.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import os

from ..functions.grid import Grid
from ..operators import analytics, bridges, context_model, drift, graph, long_context, metrics, parity, sampling, sketches, trips, trust, vocab
from ..sources import files
from ..sources.tables import read_cell_sentences, read_pings, read_stands, read_table, read_taxis, read_trips
from ..streaming import feed as streams
from ..streaming import live_fill
from . import jobs, model_upkeep
from . import pipelines as P
from .workspace import feed_dir, job_dir, lasting_dir, materialize

# -- raw trips ---------------------------------------------------------------


def read_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip key and polyline text of every row of the trip export, exactly as stored.

    The export is read with its declared schema (no inference pass); CSV
    exports of the same table are read by ``sources.tables.read_trip_export_csv``.
    """
    return read_trips(spark, data_dir).select("trip_id", "polyline")


def parse_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.parse_polylines(read_trips(spark, data_dir))


def index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.index_cells(read_trips(spark, data_dir))


def cell_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.cell_centres(trips.index_cells(read_trips(spark, data_dir)))


def explode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.explode_cells(trips.index_cells(read_trips(spark, data_dir)))


def drop_empty_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.drop_empty_trips(trips.index_cells(read_trips(spark, data_dir)))


def cell_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.cell_sequences(trips.index_cells(read_trips(spark, data_dir)))


def tokenize_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.tokenize_sequences(cell_sequences(spark, data_dir))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.corpus_stats(trips.with_parsed(read_trips(spark, data_dir)))


def cell_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point visits per grid cell over all trip rows."""
    return analytics.cell_counts(trips.with_parsed(read_trips(spark, data_dir)))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.length_stats(trips.index_cells(read_trips(spark, data_dir)))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = analytics.cell_counts(trips.with_parsed(read_trips(spark, data_dir))).withColumnRenamed("cell", "token")
    return vocab.build_vocabulary(materialize(counts))


def trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_points(trips.with_parsed(read_trips(spark, data_dir)))


def polyline_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = trips.with_parsed(read_trips(spark, data_dir))
    return parsed.groupBy("status", "missing_data").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("trip_id").alias("n_trip_ids"),
    )


def quarantine_bad_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set invalid rows aside with the reason and index the rest."""
    return jobs.quarantine_trips(spark, read_trips(spark, data_dir), job_dir(spark, "quarantine_bad_polylines", data_dir))


def dedupe_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.dedupe_trip_deliveries(read_trips(spark, data_dir))


def _latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.dedupe_trip_deliveries(read_trips(spark, data_dir))


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.collapse_repeats(trips.index_cells(read_trips(spark, data_dir)))


def cell_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = trips.with_parsed(_latest_trips(spark, data_dir))
    return analytics.cell_trip_counts(trips.trip_points(parsed, keep=("taxi_id",)))


def top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_cells(cell_frequencies(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.length_histogram(trips.with_parsed(_latest_trips(spark, data_dir)))


def call_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.call_type_mix(trips.with_parsed(_latest_trips(spark, data_dir)))


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cell_transitions(trips.index_cells(read_trips(spark, data_dir)))


def origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = P.indexed_all(_latest_trips(spark, data_dir)).where(F.col("status") == "ok")
    return analytics.origin_destination(latest)


def trips_per_taxi_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trips_per_taxi_day(P.indexed_all(_latest_trips(spark, data_dir)), read_taxis(spark, data_dir))


def stand_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stand_trip_stats(P.indexed_all(_latest_trips(spark, data_dir)), read_stands(spark, data_dir))


def operator_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.operator_activity(trips.with_parsed(_latest_trips(spark, data_dir)), read_taxis(spark, data_dir))


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trip_distance(trips.with_parsed(_latest_trips(spark, data_dir)))


def gps_jump_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.gps_jump_points(trips.trip_points(trips.with_parsed(_latest_trips(spark, data_dir))))


def trip_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trip_bounding_boxes(P.indexed_all(_latest_trips(spark, data_dir)))


def cell_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cell_dwell_time(trips.index_cells(_latest_trips(spark, data_dir)))


def hourly_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_trip_volume(trips.with_parsed(_latest_trips(spark, data_dir)))


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = trips.with_parsed(_latest_trips(spark, data_dir))
    return analytics.approx_distinct_cells(trips.trip_points(parsed, keep=("start_ts",)))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_length_quantiles(trips.with_parsed(_latest_trips(spark, data_dir)))


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_trips(_latest_trips(spark, data_dir)).select("trip_id", "taxi_id", "start_ts", "polyline")


def resolution_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.resolution_sweep(trips.with_parsed(read_trips(spark, data_dir)))


# -- cell sentences ------------------------------------------------------------


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.normalize_sentences(read_cell_sentences(spark, data_dir))


def _corpus(spark: SparkSession, data_dir: str) -> P.SentenceCorpus:
    # seq_id is unique in cell_sentences, so trip ids never repeat here.
    return P.sentence_corpus(_tokens(spark, data_dir), unique_keys=True)


def read_sentence_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cell_sentences(spark, data_dir).select(F.col("seq_id").alias("trip_id"), "sentence", "source_file")


def normalize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir)


def sentence_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sentence_vocabulary(_tokens(spark, data_dir))


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_trips(_tokens(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_sizes(split_trips(spark, data_dir))


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corpus(spark, data_dir).encoded()


def decode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _corpus(spark, data_dir)
    return vocab.decode_tokens(c.encoded(), c.vocab, unique_keys=True)


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corpus(spark, data_dir).training_examples()


def oov_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _corpus(spark, data_dir)
    known = c.split_tokens("train").select(F.explode("tokens").alias("token")).distinct().withColumn("_known", F.lit(True))
    held = c.with_split().where(F.col("split").isin("eval", "test")).select("split", F.explode("tokens").alias("token"))
    per_split = held.join(known, "token", "left").groupBy("split").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count(F.when(F.col("_known").isNull(), 1)).alias("n_unknown")
    )
    names = spark.createDataFrame([("eval",), ("test",)], "split string")
    out = names.join(per_split, "split", "left").select(
        "split",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_unknown", F.lit(0)).cast("bigint").alias("n_unknown"),
    )
    return out.withColumn("rate", F.try_divide(F.col("n_unknown").cast("double"), F.when(F.col("n_tokens") > 0, F.col("n_tokens"))))


def mask_one_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corpus(spark, data_dir).masks("test")


def mlm_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _corpus(spark, data_dir)
    size = c.vocab.count()
    train = c.training_examples().where(F.col("split") == "train")
    return sampling.mlm_mask(train, size)


def pad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.pad_batches(mlm_mask(spark, data_dir))


def fit_context_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corpus(spark, data_dir).fit()


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return context_model.model_summary(fit_context_model(spark, data_dir))


def fill_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _corpus(spark, data_dir)
    return context_model.fill_mask(P.encoded_masks(c.masks("test"), c.vocab), c.fit(), c.vocab)


def _pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, P.SentenceCorpus]:
    c = _corpus(spark, data_dir)
    return P.prediction_pairs(c.masks("test"), c.fit(), c.vocab), c


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, _ = _pairs(spark, data_dir)
    return metrics.class_counts(pairs)


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluation_metrics(class_counts(spark, data_dir))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, c = _pairs(spark, data_dir)
    return metrics.per_class_report(metrics.class_counts(pairs), c.vocab)


def topk_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _corpus(spark, data_dir)
    enc = P.encoded_masks(c.masks("test"), c.vocab)
    ranked = context_model.fill_mask(enc, c.fit(), c.vocab)
    return metrics.topk_hit_rate(ranked, enc.select("trip_id", "label_id"))


def confusion_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    pairs, c = _pairs(spark, data_dir)
    wrong = pairs.where(F.col("predicted_id").isNotNull() & (F.col("label_id") != F.col("predicted_id")))
    counted = wrong.groupBy("label_id", "predicted_id").agg(F.count(F.lit(1)).alias("n"))
    names = c.vocab.select("token_id", "token")
    named = counted.join(names.withColumnRenamed("token_id", "label_id").withColumnRenamed("token", "label"), "label_id").join(
        names.withColumnRenamed("token_id", "predicted_id").withColumnRenamed("token", "predicted"), "predicted_id"
    )
    return named.orderBy(F.col("n").desc(), "label", "predicted").limit(k).select("label", "predicted", "n")


def copy_neighbour_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    m = sampling.mask_neighbours(_corpus(spark, data_dir).masks("test"))
    guess = F.coalesce("left_token", "right_token")
    same = (F.col("label") == F.col("left_token")) | (F.col("label") == F.col("right_token"))
    return m.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.try_divide(F.count(F.when(guess == F.col("label"), 1)).cast("double"), F.count(F.lit(1))).alias("accuracy"),
        F.try_divide(F.count(F.when(same, 1)).cast("double"), F.count(F.lit(1))).alias("same_as_neighbour"),
    )


def fill_mask_long_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five likeliest cells of each masked test position, from contexts of up to six cells."""
    c = _corpus(spark, data_dir)
    return long_context.fill_from_long_contexts(c.masks("test"), c.fit_long_contexts())


def context_length_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on held-out trips with one neighbour on each side and with longer contexts.

    One row for masks that repeat a neighbouring cell, which are easy, and one
    for all others: ``mask_group, n_test, accuracy, long_accuracy``.
    """
    c = _corpus(spark, data_dir)
    masks = sampling.mask_neighbours(materialize(c.masks("test").unionByName(c.masks("eval"))))
    easy = F.coalesce((F.col("label") == F.col("left_token")) | (F.col("label") == F.col("right_token")), F.lit(False))
    short = P.prediction_pairs(masks, c.fit(), c.vocab).select("trip_id", (F.col("label_id") == F.col("predicted_id")).alias("_short"))
    long = long_context.fill_from_long_contexts(masks, c.fit_long_contexts(), k=1).select("trip_id", F.col("token").alias("_long"))
    rows = masks.select("trip_id", "label", F.when(easy, "repeats a neighbour").otherwise("differs from both").alias("mask_group"))
    counted = rows.join(short, "trip_id", "left").join(long, "trip_id", "left").groupBy("mask_group").agg(
        F.count("*").alias("n_test"), F.count_if("_short").alias("_a"), F.count_if(F.col("_long") == F.col("label")).alias("_b")
    )
    return counted.select("mask_group", "n_test", (F.col("_a") / F.col("n_test")).alias("accuracy"), (F.col("_b") / F.col("n_test")).alias("long_accuracy"))


def grid_cell_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far this grid's cells agree with another hexagon indexer's on the same points, by resolution."""
    return parity.cell_parity(read_table(spark, data_dir, "indexed_points"))


def copied_trip_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy apart for trips whose exact copy was in the training data and for all others."""
    pairs, c = _pairs(spark, data_dir)
    trained = c.split_tokens("train").select("tokens").distinct()
    copied = c.split_tokens("test").join(trained, "tokens", "left_semi").select("trip_id", F.lit("copied").alias("trip_group"))
    scored = pairs.join(copied, "trip_id", "left").withColumn("trip_group", F.coalesce("trip_group", F.lit("unseen")))
    counted = scored.groupBy("trip_group").agg(F.count("*").alias("n_test"), F.count_if(F.col("label_id") == F.col("predicted_id")).alias("n_correct"))
    both = spark.createDataFrame([("copied",), ("unseen",)], "trip_group string").join(counted, "trip_group", "left").fillna(0)
    return both.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def trivial_mask_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    m = sampling.mask_neighbours(_corpus(spark, data_dir).masks("test"))
    same = (F.col("label") == F.col("left_token")) | (F.col("label") == F.col("right_token"))
    agg = m.agg(F.count(F.lit(1)).cast("bigint").alias("n_test"), F.count(F.when(same, 1)).cast("bigint").alias("n_trivial"))
    return agg.withColumn("share", F.try_divide(F.col("n_trivial").cast("double"), F.col("n_test")))


def next_cell_forecast(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Next cell of each test trip from its last observed token, by the level-1 context counts.

    The trip's last token is the left context at
    distance 1; the candidates are level-1 counts (falling back to level 3).
    Output: ``trip_id, last_token, rank, token, score``.
    """
    c = _corpus(spark, data_dir)
    test = c.split_tokens("test").select("trip_id", F.element_at("tokens", -1).alias("last_token"))
    enc = vocab.lookup_ids(test, c.vocab, "last_token", "_l")
    ctx = enc.select("trip_id", "last_token", F.col("_l").cast("int").alias("l"), F.lit(1).alias("dl"), F.lit(-1).alias("r"), F.lit(-1).alias("dr"))
    ranked = context_model.rank_candidates(ctx, c.fit(), k, levels=(1, 3))
    named = ctx.join(ranked, ["l", "dl", "r", "dr"]).join(c.vocab.select("token_id", "token"), "token_id", "left")
    return named.select("trip_id", "last_token", "rank", "token", "level", "score")


# -- live feed -----------------------------------------------------------------



# -- heavy hitters, graphs -------------------------------------------------------


def heavy_hitter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = trips.trip_points(trips.with_parsed(read_trips(spark, data_dir)))
    return sketches.heavy_hitters(pts, "cell", phi=0.01).withColumnRenamed("item", "cell")


def cell_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    moves = cell_transitions(spark, data_dir)
    nodes = moves.select(F.col("from_cell").alias("node")).unionByName(moves.select(F.col("to_cell").alias("node")))
    edges = moves.where(F.col("n") >= 2).select(F.col("from_cell").alias("a"), F.col("to_cell").alias("b"))
    return graph.connected_components(nodes, edges).withColumnRenamed("node", "cell")


def cell_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    moves = cell_transitions(spark, data_dir).select(F.col("from_cell").alias("src"), F.col("to_cell").alias("dst"), F.col("n").cast("double").alias("w"))
    return graph.pagerank(moves).withColumnRenamed("node", "cell")


# -- imputation --------------------------------------------------------------------


def imputation_inputs(spark: SparkSession, data_dir: str, max_gap: int = 3):
    """Context model and held-out points for trip imputation.

    The model is fitted with ``max_gap`` on the train split of the trips' cell
    sentences (vocabulary over all trips); the points are every point of the
    deduplicated test-split trips.  Returns ``(model, vocabulary, points)``.
    """
    raw = read_trips(spark, data_dir)
    # Parsed once: the vocabulary, the split and the training tokens all read these cells.
    cells = materialize(trips.drop_empty_trips(trips.index_cells(raw)))
    corpus = P.sentence_corpus(cells.select("trip_id", F.col("cells").alias("tokens")), P.cell_vocabulary(cells))
    test_ids = corpus.splits.where(F.col("split") == "test").select("trip_id")
    latest = trips.with_parsed(trips.dedupe_trip_deliveries(raw).join(test_ids, "trip_id", "left_semi"))
    return corpus.fit(max_gap), corpus.vocab, trips.trip_points(latest).select("trip_id", "pos", "lon", "lat")


# -- files, jobs and upkeep -----------------------------------------------------------


def sequences_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "sequences_roundtrip", data_dir), "sentences")
    files.write_sentences_csv(cell_sequences(spark, data_dir), path)
    return files.read_sentences_csv(spark, path)


def vocab_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "vocab_roundtrip", data_dir), "vocab.json")
    files.write_vocab_json(build_vocabulary(spark, data_dir), path)
    return files.read_vocab_json(spark, path)


def holdout_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "holdout_roundtrip", data_dir), "holdout")
    c = _corpus(spark, data_dir)
    files.write_splits(c.with_split(), path)
    return files.read_split(spark, path, "test").select("trip_id", "tokens")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "model_roundtrip", data_dir), "model")
    c = _corpus(spark, data_dir)
    files.save_model(c.fit(), c.vocab, {"max_len": P.TRAIN_MAX_LEN, "max_gap": 1, "split_seed": 42}, path)
    counts, _, _ = files.load_model(spark, path)
    return counts


def write_points_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(job_dir(spark, "write_points_by_day", data_dir), "points")
    return jobs.write_points_by_day(spark, read_trips(spark, data_dir), path)


def merge_trip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    target = os.path.join(lasting_dir(spark, "merge_trip_deliveries", data_dir), "trips")
    return jobs.merge_trip_deliveries(spark, read_trips(spark, data_dir), target)


def extend_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = os.path.join(lasting_dir(spark, "extend_vocabulary", data_dir), "vocab")
    return jobs.extend_vocabulary_job(spark, read_trips(spark, data_dir), folder)


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "preprocess_job", data_dir)
    return jobs.preprocess_job(spark, read_trips(spark, data_dir), out)


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = job_dir(spark, "train_job", data_dir)
    sentences = read_cell_sentences(spark, data_dir).select(F.col("seq_id").alias("trip_id"), "sentence")
    return jobs.train_job(spark, sentences, out)


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train_dir = job_dir(spark, "train_job", data_dir)
    if not files.is_done(spark, train_dir):
        train_job(spark, data_dir)
    return jobs.evaluate_job(spark, train_dir, job_dir(spark, "evaluate_job", data_dir))


def saved_fill_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of the archive's gap-filling model; it is fitted only if none has been saved yet."""
    model_dir = os.path.join(lasting_dir(spark, "fill_trips_job", data_dir), "model")
    if not files.is_done(spark, model_dir):
        jobs.train_fill_model(spark, read_trips(spark, data_dir), model_dir)
    return model_dir


def repair_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace GPS glitches in the archived trips by points that the saved gap-filling model predicts."""
    return jobs.repair_trips(spark, read_trips(spark, data_dir), saved_fill_model(spark, data_dir), lasting_dir(spark, "repair_trips_job", data_dir))


def refresh_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the saved vocabulary and context model up to date with the trips delivered since the last run."""
    rows = model_upkeep.refresh_from_archive(spark, read_trips(spark, data_dir), lasting_dir(spark, "refresh_model_job", data_dir))
    return rows.select("level", "left", "right", "token", "n")


def fill_trust_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each cell is right where a model of all other trips names it."""
    return trust.fill_trust(trips.index_cells(_latest_trips(spark, data_dir)))


def run_all_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.run_all_modes(spark, read_trips(spark, data_dir), job_dir(spark, "run_all_modes", data_dir))


# -- streams -------------------------------------------------------------------------


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # The table may be one file or a folder of part files; a pattern finds both.
    return streams.read_feed(spark, f"{data_dir}/pings.parque[t]")


def _feed_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    return feed_dir(spark, job, data_dir, f"{data_dir}/pings.parquet")


def ingest_pings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.ingest_pings_stream(spark, _feed(spark, data_dir), _feed_dir(spark, "ingest_pings_stream", data_dir))


def stream_trip_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_trip_cells(spark, _feed(spark, data_dir), _feed_dir(spark, "stream_trip_cells", data_dir))


def stream_cell_counts_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_cell_counts_windowed(spark, _feed(spark, data_dir), _feed_dir(spark, "stream_cell_counts_windowed", data_dir))


def impute_gaps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the live trips' filled gaps current as fixes arrive, with the saved gap-filling model."""
    return live_fill.fill_live_trips(spark, _feed(spark, data_dir), saved_fill_model(spark, data_dir), _feed_dir(spark, "impute_gaps_stream", data_dir))
