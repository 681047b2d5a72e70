import math

import pytest
from pyspark.sql import functions as F

from gridtrail.functions.grid import Grid, points_to_tokens
from gridtrail.functions.polyline import format_polyline, parse_polyline
from gridtrail.operators import trips

# Edge cases of the polyline format: input text, expected status and point count.
CASES = [
    ("[[-8.61,41.14],[-8.62,41.15]]", "ok", 2),
    ("[[1, 2],[3, 4]]", "ok", 2),
    ("[[1,2], [3,4]]", "ok", 2),
    ("[[1,2,3]]", "ok", 1),
    ("[]", "empty", 0),
    ("[[]]", "empty", 0),
    ("", "empty", 0),
    (None, "invalid", None),
    ("[1,2]", "invalid", None),
    ("[[1,2],[3,4", "invalid", None),
    ("[[.5,+1]]", "invalid", None),
    ("[[1]]", "invalid", None),
    ("[[a,b]]", "invalid", None),
    ("[[null,1]]", "invalid", None),
    ("[[NaN,1]]", "invalid", None),
    (" [[1,2]]\n", "ok", 1),
    ("[[1,2],[]]", "invalid", None),
    ("[[1,2],,[3,4]]", "invalid", None),
    ("[[200,1]]", "invalid", None),
    ("[[1 2]]", "invalid", None),
]


def test_parse_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, p string")
    rows = {r["i"]: r for r in df.select("i", parse_polyline(F.col("p")).alias("x")).select("i", "x.*").collect()}
    for i, (text, status, n) in enumerate(CASES):
        assert rows[i]["status"] == status, text
        assert rows[i]["n_points"] == n, text
        if status == "ok":
            assert rows[i]["points"][0]["lon"] == float(text.strip().strip("[]").split(",")[0])


def test_quarantine_reasons(spark):
    data = [(1, None), (2, "[[1,2],[3,4"), (3, "[[1]]"), (4, "[[1,2]]"), (5, "[]"), (6, "[[1,95]]")]
    df = spark.createDataFrame(data, "trip_id bigint, polyline string").withColumn("ingested_at", F.current_timestamp())
    out = {r["trip_id"]: r["reason"] for r in trips.quarantine_bad_polylines(df).collect()}
    assert out == {1: "null", 2: "malformed", 3: "bad_point", 6: "bad_point"}


def test_known_cell_tokens(spark):
    rows = [(-8.647607, 41.155739), (-8.646790, 41.156368), (-8.645973, 41.156997)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    g = Grid()
    got = [r[0] for r in df.select(g.token(F.col("lon"), F.col("lat"))).collect()]
    assert got == ["9_-11294_18436", "9_-11294_18436", "9_-11294_18437"]
    assert abs(g.edge_m - 201.35) < 0.01


def _plane(g: Grid, lon: float, lat: float):
    x = 6371007.18 * math.cos(math.radians(g.lat0)) * math.radians(lon) / g.edge_m
    y = 6371007.18 * math.sin(math.radians(lat)) / (math.cos(math.radians(g.lat0)) * g.edge_m)
    return x, y


@pytest.mark.parametrize("res", [7, 9, 10])
def test_nearest_centre_and_round_trip(spark, res):
    """A point's cell has the nearest centre in the projected plane, and centres index to themselves."""
    g = Grid(res)
    pts = [(-8.7 + 0.0137 * i, 41.05 + 0.0091 * ((i * 7) % 23)) for i in range(200)]
    df = spark.createDataFrame(pts, "lon double, lat double").withColumn("cell", g.token(F.col("lon"), F.col("lat")))
    df = df.withColumn("c", g.centre(F.col("cell"))).withColumn("again", g.token(F.col("c.lon"), F.col("c.lat")))
    for r in df.collect():
        assert r["again"] == r["cell"]
        _, q, rr = (int(v) for v in r["cell"].split("_"))
        px, py = _plane(g, r["lon"], r["lat"])
        best = None
        for dq in range(-2, 3):
            for dr in range(-2, 3):
                cx, cy = math.sqrt(3) * (q + dq + (rr + dr) / 2), 1.5 * (rr + dr)
                d = (px - cx) ** 2 + (py - cy) ** 2
                if best is None or d < best[0] - 1e-9:
                    best = (d, dq, dr)
        assert best[1:] == (0, 0)


def test_format_polyline_round_trip(spark):
    df = spark.createDataFrame([("[[-8.610000,41.140000],[-8.620001,41.150002]]",)], "p string")
    parsed = df.select(parse_polyline(F.col("p")).alias("x"))
    text = parsed.select(format_polyline(F.col("x.points"))).first()[0]
    assert text == "[[-8.610000,41.140000],[-8.620001,41.150002]]"


def test_index_explode_sequences(spark):
    rows = [(1, "[[-8.647607,41.155739],[-8.646790,41.156368],[-8.645973,41.156997]]"), (2, "[]"), (3, "[[-8.647607,41.155739]]"), (4, None)]
    df = spark.createDataFrame(rows, "trip_id bigint, polyline string")
    cells = trips.index_cells(df)
    assert sorted(r["trip_id"] for r in cells.collect()) == [1, 2, 3]
    seq = {r["trip_id"]: r["sequence"] for r in trips.cell_sequences(cells).collect()}
    assert seq == {1: "9_-11294_18436 9_-11294_18436 9_-11294_18437", 3: "9_-11294_18436"}
    assert trips.explode_cells(cells).count() == 4
    toks = {r["trip_id"]: r["tokens"] for r in trips.tokenize_sequences(trips.cell_sequences(cells)).collect()}
    assert toks[1] == seq[1].split(" ")
    collapsed = {r["trip_id"]: (r["cells"], r["runs"]) for r in trips.collapse_repeats(cells).collect()}
    assert collapsed[1] == (["9_-11294_18436", "9_-11294_18437"], [2, 1])


def test_points_to_tokens_keeps_order(spark):
    g = Grid()
    df = spark.createDataFrame([(1, "[[1,2],[3,4],[1,2]]")], "trip_id bigint, p string")
    out = df.select(points_to_tokens(parse_polyline(F.col("p"))["points"], g).alias("c")).first()[0]
    assert out[0] == out[2] and out[0] != out[1]
