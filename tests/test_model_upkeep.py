"""A model that is kept up to date equals one fitted afresh, whatever the batches."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from gridtrail.operators import trips
from gridtrail.plans import model_upkeep
from gridtrail.sources import files
from gridtrail.sources.tables import TRIPS_SCHEMA, read_trips

COLUMNS = ["level", "left", "right", "token", "n"]
PLACES = {"a": (-8.60, 41.15), "b": (-8.62, 41.16), "c": (-8.64, 41.17), "d": (-8.66, 41.18)}


def polyline(places):
    return "[" + ",".join(f"[{PLACES[p][0]},{PLACES[p][1]}]" for p in places) + "]"


@pytest.fixture(scope="module")
def deliveries(spark):
    """Made-up deliveries: trips that come again longer, shorter, empty and broken, and exact copies."""
    rows = [
        (1, "2013-12-01", polyline("ab")),
        (1, "2014-01-02", polyline("abc")),
        (2, "2013-12-02", polyline("aab")),
        (2, "2014-01-03", "[]"),
        (3, "2013-12-03", polyline("ca")),
        (3, "2014-01-03", "[[broken"),
        (3, "2014-01-05", polyline("cd")),
        (4, "2014-01-02", polyline("dd")),
        (4, "2014-01-02", polyline("dd")),
        (5, "2013-12-30", polyline("abab")),
        (6, "2014-01-06", None),
    ]
    table = spark.createDataFrame(rows, "trip_id bigint, day string, polyline string").withColumn("ingested_at", F.to_timestamp("day"))
    return table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIPS_SCHEMA])


def counted(df):
    return {tuple(r[c] for c in COLUMNS[:-1]): r["n"] for r in df.collect()}


def brute_force(sequences):
    counts = collections.Counter()
    for cells in sequences:
        padded = ["[CLS]", *cells, "[SEP]"]
        for left, token, right in zip(padded, padded[1:], padded[2:]):
            counts.update([(0, left, right, token), (1, left, "", token), (2, "", right, token), (3, "", "", token)])
    return counts


def latest_cells(raw):
    return [r["cells"] for r in trips.index_cells(trips.dedupe_trip_deliveries(raw)).collect()]


def test_redelivered_trips_replace_their_counts(spark, deliveries, scratch):
    rows = model_upkeep.refresh_from_archive(spark, deliveries, scratch)
    sequences = latest_cells(deliveries)
    assert sorted(map(len, sequences)) == [0, 2, 2, 3, 4]
    assert counted(rows) == brute_force(sequences)


def test_any_batches_give_the_same_counts_and_keep_ids(spark, deliveries, scratch):
    expected, known = brute_force(latest_cells(deliveries)), {}
    days = [F.to_date("ingested_at") == d for d in ("2014-01-03", "2013-12-01", "2014-01-06", "2014-01-02")]
    for day in [*days, F.lit(True), F.lit(True)]:
        model_upkeep.refresh_model(spark, deliveries.where(day), scratch)
        counts, vocabulary, _ = model_upkeep.load_latest(spark, scratch)
        now = {r["token"]: r["token_id"] for r in vocabulary.collect()}
        assert known.items() <= now.items() and len(set(now.values())) == len(now)
        assert counts.where("n < 1").count() == 0
        known = now
    rows = model_upkeep.context_model.contexts_to_tokens(counts, vocabulary)
    assert counted(rows) == expected
    visits = {r["token"]: r["n"] for r in vocabulary.where("n > 0").collect()}
    assert visits == {k[-1]: n for k, n in expected.items() if k[0] == 3}
    assert not model_upkeep.refresh_model(spark, deliveries, scratch), "nothing is new the second time"


def test_a_stopped_refresh_is_not_used_and_not_counted_twice(spark, deliveries, scratch, monkeypatch):
    model_upkeep.refresh_model(spark, deliveries.where("ingested_at < '2014-01-01'"), scratch)
    before = counted(model_upkeep.context_model.contexts_to_tokens(*model_upkeep.load_latest(spark, scratch)[:2]))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(files, "mark_done", stop)
        with pytest.raises(KeyboardInterrupt):
            model_upkeep.refresh_model(spark, deliveries, scratch)
    assert counted(model_upkeep.context_model.contexts_to_tokens(*model_upkeep.load_latest(spark, scratch)[:2])) == before
    assert counted(model_upkeep.refresh_from_archive(spark, deliveries, scratch)) == brute_force(latest_cells(deliveries))


def test_refreshed_archive_equals_a_fresh_fit(spark, data_root, scratch):
    raw = read_trips(spark, os.path.join(data_root, "sf0.001"))
    assert counted(model_upkeep.refresh_from_archive(spark, raw, scratch)) == brute_force(latest_cells(raw))
