"""Vocabulary files and lookups at their edges."""

import json
import os

from gridtrail.operators import analytics, trips, vocab
from gridtrail.plans import jobs, queries
from gridtrail.sources import files
from gridtrail.sources.tables import read_trips


def test_json_is_one_object_with_a_token_a_line(spark, scratch):
    tokens = ["[PAD]", "a\nb", 'say "x"', "é,}", "{", "\\", "Z", "z", " "]
    table = spark.createDataFrame([(t, i) for i, t in enumerate(tokens)], "token string, token_id int").repartition(4)
    files.write_vocab_json(table, scratch + "/v")
    parts = [p for p in os.listdir(scratch + "/v") if p.startswith("part-")]
    with open(os.path.join(scratch, "v", parts[0]), encoding="utf-8") as file:
        text = file.read()
    assert len(parts) == 1 and json.loads(text) == {t: i for i, t in enumerate(tokens)}
    assert len(text.splitlines()) == len(tokens) + 2
    assert {r["token"]: r["token_id"] for r in files.read_vocab_json(spark, scratch + "/v").collect()} == json.loads(text)


def test_a_whole_object_in_one_line_is_read_too(spark, scratch):
    with open(os.path.join(scratch, "vocab.txt"), "w") as file:
        json.dump({"[PAD]": 0, "cell": 5}, file)
    assert dict(files.read_vocab_json(spark, scratch).collect()) == {"[PAD]": 0, "cell": 5}


def test_lookups_keep_every_element_whichever_way_it_goes(spark, monkeypatch):
    monkeypatch.setattr(vocab, "BUSIEST", 2)
    table = vocab.build_vocabulary(spark.createDataFrame([(f"t{i}", 100 - i) for i in range(20)], "token string, n bigint"))
    rows = [(1, ["t0", "t7", "t0", None, "new", "t1"]), (2, []), (3, None), (4, ["t19"]), (5, ["t0"] * 50)]
    encoded = vocab.encode_tokens(spark.createDataFrame(rows, "trip_id long, tokens array<string>"), table, unique_keys=True)
    got = {r["trip_id"]: r["input_ids"] for r in encoded.collect()}
    assert got == {1: [5, 12, 5, 1, 1, 6], 2: [], 4: [24], 5: [5] * 50}
    back = {r["trip_id"]: r["tokens"] for r in vocab.decode_tokens(encoded, table, unique_keys=True).collect()}
    assert back == {1: ["t0", "t7", "t0", "[UNK]", "[UNK]", "t1"], 2: [], 4: ["t19"], 5: ["t0"] * 50}


def test_corpus_statistics_read_each_trip_once(spark, data_root):
    stats = queries.corpus_stats(spark, os.path.join(data_root, "sf0.001"))
    assert stats._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    rows = [("ok", 2, ["a", "b"]), ("ok", 3, ["a", "a", "c"]), ("empty", 0, []), ("invalid", None, None)]
    made_up = analytics.corpus_stats(spark.createDataFrame(rows, "status string, n_points int, cells array<string>"))
    assert tuple(made_up.first()) == (4, 1, 1, 5, 3, 8)
    assert tuple(analytics.corpus_stats(spark.createDataFrame([], "status string, n_points int, cells array<string>")).first()) == (0, 0, 0, 0, 0, 5)


def test_rows_beside_the_quarantine_are_carried_on(spark, data_root, scratch):
    raw = read_trips(spark, os.path.join(data_root, "sf0.001"))
    bad = jobs.quarantine_trips(spark, raw, scratch)
    expected = trips.quarantine_bad_polylines(raw)
    assert sorted(map(repr, bad.collect())) == sorted(map(repr, expected.select(bad.columns).collect())) != []
    assert spark.read.parquet(os.path.join(scratch, "cells")).count() + bad.count() == raw.count()
