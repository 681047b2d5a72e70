"""Property tests: parsing round trips, and results independent of partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtrail.functions.polyline import parse_stages
from gridtrail.operators import analytics, trips

coords = st.tuples(st.integers(-180_000_000, 180_000_000), st.integers(-90_000_000, 90_000_000))
trip = st.lists(coords, min_size=0, max_size=40)
space = st.sampled_from(["", " ", "\n", "\t", "  "])


def _text(points, pad):
    return pad + "[" + ("," + pad).join(f"[{x / 1e6:.6f},{pad}{y / 1e6:.6f}]" for x, y in points) + "]" + pad


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(trip, space), min_size=1, max_size=12))
def test_formatted_points_parse_back(spark, rows):
    df = spark.createDataFrame([(i, _text(p, pad)) for i, (p, pad) in enumerate(rows)], "trip_id bigint, polyline string")
    got = {r["trip_id"]: r for r in parse_stages(df, "polyline").collect()}
    for i, (points, _) in enumerate(rows):
        r = got[i]
        assert r["status"] == ("ok" if points else "empty")
        assert [(round(p["lon"] * 1e6), round(p["lat"] * 1e6)) for p in r["points"]] == list(points)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=30), st.integers(1, 7))
def test_cell_counts_do_not_depend_on_partitioning(spark, trip_list, parts):
    df = spark.createDataFrame([(i, _text(p, "")) for i, p in enumerate(trip_list)], "trip_id bigint, polyline string")
    a = sorted(analytics.cell_counts(trips.with_parsed(df)).collect())
    b = sorted(analytics.cell_counts(trips.with_parsed(df.repartition(parts))).collect())
    c = sorted(analytics.cell_frequencies(trips.index_cells(df.repartition(parts, F.col("trip_id")))).collect())
    assert a == b == c
