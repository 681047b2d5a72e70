"""Restored sparse trips and the trust in filled cells, against brute force on small made-up trips."""

import collections
import itertools
import os

import pytest
from pyspark.sql import functions as F

from gridtrail.functions.grid import Grid, points_to_tokens
from gridtrail.operators import bridges, trust
from gridtrail.plans import queries


def brute_force_between(moves, left, right, step):
    """Chances of every cell at each position, from all chains of moves between two cells."""
    cells = {c for move in moves for c in move}
    chances = [collections.Counter() for _ in range(step - 1)]
    for middle in itertools.product(cells, repeat=step - 1):
        chain, p = [left, *middle, right], 1.0
        for move in itertools.pairwise(chain):
            p *= moves.get(move, 0.0)
        for counter, cell in zip(chances, middle):
            counter[cell] += p
    whole = sum(chances[0].values())
    if not whole:
        return {}
    best = (min(c.items(), key=lambda x: (-round(x[1] / whole, 9), x[0])) for c in chances)
    return {dl: (cell, pytest.approx(p / whole)) for dl, (cell, p) in enumerate(best, 1)}


def test_likeliest_cells_equal_brute_force(spark):
    moves = {("a", "a"): 0.5, ("a", "b"): 0.25, ("a", "c"): 0.25, ("b", "d"): 1.0, ("c", "d"): 1.0, ("d", "d"): 0.4, ("d", "a"): 0.6}
    pairs = [("a", "d"), ("d", "d"), ("b", "c"), ("a", "x"), ("x", "a")]
    table = spark.createDataFrame([(*k, p) for k, p in moves.items()], "a string, b string, chance double")
    for step in (2, 4):
        got = collections.defaultdict(dict)
        for r in bridges.likeliest_between(spark.createDataFrame(pairs, "l_cell string, r_cell string"), table, step).collect():
            got[r["l_cell"], r["r_cell"]][r["dl"]] = (r["cell"], r["prob"])
        assert dict(got) == {pair: e for pair in pairs if (e := brute_force_between(moves, *pair, step))}


def test_moves_leave_out_glitches_and_count_stays(spark):
    points = [(-8.6, 41.1), (-8.6, 41.1), (-8.601, 41.1), (0.0, 0.0), (-8.6, 41.1)]
    rows = [("ok", points, list("aabza")), ("ok", points[:1], ["a"]), ("ok", [], []), ("invalid", None, None)]
    indexed = spark.createDataFrame(rows, "status string, points array<struct<lon:double,lat:double>>, cells array<string>")
    assert {tuple(r) for r in bridges.move_chances(indexed).collect()} == {("a", "a", 0.5), ("a", "b", 0.5)}


def test_moves_need_no_cells(spark):
    points = [(-8.6 + i % 7 / 500, 41.1 + i % 3 / 700) for i in range(40)]
    parsed = spark.createDataFrame([("ok", points), ("ok", points[5:9]), ("invalid", None)], "status string, points array<struct<lon:double,lat:double>>")
    indexed = parsed.withColumn("cells", points_to_tokens(F.col("points"), Grid()))
    moves = {tuple(r) for r in bridges.move_chances(parsed).collect()}
    assert len(moves) > 3 and moves == {tuple(r) for r in bridges.move_chances(indexed).collect()}


def test_only_kept_fixes_matter_and_wide_gaps_stay_open(spark):
    fixes = [(1, p, -8.6 + p / 1000, 41.1) for p in range(9)] + [(2, 0, -8.6, 41.1), (2, 8, -8.5, 41.2), (2, 12, -8.5, 41.3), (2, 16, -8.6, 41.2), (3, 0, -8.6, 41.1), (3, 12, 0.0, 0.0)]
    table = spark.createDataFrame(fixes, "trip_id long, pos int, lon double, lat double")
    moves = spark.createDataFrame([], "a string, b string, chance double")
    rows = {(r["trip_id"], r["pos"]): r for r in bridges.restore_trips(table, moves, 4).collect()}
    assert sorted(rows) == [(1, p) for p in range(9)] + [(2, 0), *((2, p) for p in range(8, 17)), (3, 0), (3, 12)]
    assert {k for k, r in rows.items() if r["source"] == "observed"} == {k for k in rows if k[1] % 4 == 0}
    assert rows[2, 10]["source"] == "interpolated" and rows[2, 10]["lat"] == pytest.approx(41.25)
    assert all(r["prob"] is None for r in rows.values())
    known = table.where("pos % 4 = 0")
    assert {tuple(r) for r in bridges.restore_trips(known, moves, 4).collect()} == {tuple(r) for r in rows.values()}


def test_fixes_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(lon):
        read.add(1)
        return lon

    fixes = spark.createDataFrame([(t, p, -8.6 + p / 1000, 41.1) for t in range(3) for p in range(9)], "trip_id long, pos int, lon double, lat double")
    watched = fixes.withColumn("lon", F.udf(seen, "double").asNondeterministic()("lon"))
    moves = spark.createDataFrame([], "a string, b string, chance double")
    assert len(bridges.restore_trips(watched, moves, 4).collect()) == fixes.count() == read.value


def test_likeliest_cells_when_one_fix_is_nearer(spark):
    moves = {("a", "a"): 0.5, ("a", "b"): 0.25, ("a", "c"): 0.25, ("b", "d"): 1.0, ("c", "d"): 1.0, ("d", "a"): 1.0}
    table = spark.createDataFrame([(*k, p) for k, p in moves.items()], "a string, b string, chance double")
    for step in (3, 5):
        got = {r["dl"]: (r["cell"], r["prob"]) for r in bridges.likeliest_between(spark.createDataFrame([("a", "d")], "l_cell string, r_cell string"), table, step).collect()}
        assert got == brute_force_between(moves, "a", "d", step)


def brute_force_trust(trips):
    common = collections.Counter(itertools.chain.from_iterable(trips))
    out = collections.defaultdict(lambda: [0, 0, 0])
    for hidden_in, trip in enumerate(trips):
        counts = collections.defaultdict(collections.Counter)
        for cells in (t for i, t in enumerate(trips) if i != hidden_in):
            for l, cell, r in zip(["^", *cells], cells, [*cells[1:], "$"]):
                for key in ((l, r), (l, None), (None, r)):
                    counts[key][cell] += 1
        for l, cell, r in zip(trip, trip[1:], trip[2:]):
            out[cell][0] += 1
            seen = next((c for key in ((l, r), (l, None), (None, r)) if (c := counts.get(key))), None)
            if seen:
                guess = min(seen, key=lambda c: (-seen[c], -common[c], c))
                out[guess][1] += 1
                out[guess][2] += guess == cell
    return {cell: (*n, n[2] / n[1] if n[1] else None) for cell, n in out.items()}


def test_trust_equals_refitting_without_each_trip(spark):
    trips = ["abcabdabcabe", "abcd", "abdd", "aabbccdd", "xbcx", "xyx", "a", "ab", "abdabdabc", "dcbaabcd", "bbbbb", "bbabb"]
    rows = spark.createDataFrame([(i, list(t)) for i, t in enumerate(trips)] + [(99, [])], "trip_id long, cells array<string>")
    got = {r["cell"]: (r["n_visits"], r["n_guessed"], r["n_correct"], r["trust"]) for r in trust.fill_trust(rows).collect()}
    assert got == brute_force_trust([list(t) for t in trips])
    assert got["y"][2] == 0  # visited by one trip only


def test_trips_with_equal_visits_are_judged_together(spark, monkeypatch):
    judged, guesses = [], trust._guesses
    monkeypatch.setattr(trust, "_guesses", lambda visits, *rest: judged.append(visits.count()) or guesses(visits, *rest))
    for copies in (2, 30):
        trips = [list(t) for t in ("abcabdabcabe", "aabbccdd", "xbcx") for _ in range(copies)]
        got = trust.fill_trust(spark.createDataFrame(list(enumerate(trips)), "trip_id long, cells array<string>")).collect()
        assert {r["cell"]: tuple(r)[1:] for r in got} == brute_force_trust(trips)
    assert judged[: len(judged) // 2] == judged[len(judged) // 2 :]
