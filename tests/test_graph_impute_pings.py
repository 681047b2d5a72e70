import datetime as dt
import math

import numpy as np
from gridtrail.operators import graph, sketches
from gridtrail.operators.context_model import fit_context_model
from gridtrail.operators.vocab import build_vocabulary, encode_tokens


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "h"), ("h", "c"), ("x1", "x2"), ("x2", "x3"), ("x3", "x4")]
    nodes = sorted({n for e in edges for n in e} | {"lonely"})
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: (r["component"], r["size"]) for r in graph.connected_components(ndf, edf).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 3.0), ("e", "a", 1.0)]
    nodes = sorted({n for s, d, _ in edges for n in (s, d)})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        share = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = 0.15 / n + 0.85 * (r @ share + dangling / n)
    got = {row["node"]: row["rank"] for row in graph.pagerank(spark.createDataFrame(edges, "src string, dst string, w double")).collect()}
    for k, i in idx.items():
        assert abs(got[k] - r[i]) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_heavy_hitters_bounds(spark):
    # One item holds a third of the rows; the rest spread thinly.
    items = ["hot"] * 3000 + [f"c{i % 700}" for i in range(6000)] + ["warm"] * 95
    df = spark.createDataFrame([(x,) for x in items], "cell string").repartition(5)
    got = {r["item"]: r["approx_n"] for r in sketches.heavy_hitters(df, "cell", phi=0.01).collect()}
    n = len(items)
    assert "hot" in got and "warm" in got
    assert 3000 - n / 201 <= got["hot"] <= 3000
    for item in got:
        assert items.count(item) >= (0.01 - 1 / 201) * n


def _ts(minutes):
    return dt.datetime(2014, 7, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
