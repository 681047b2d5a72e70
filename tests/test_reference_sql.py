"""Each query with reference SQL must return the same rows as that SQL in DuckDB."""

import os

import duckdb
import pytest

from gridtrail.plans import queries as Q
from gridtrail.plans import reference_sql

TABLES = ["trips", "pings", "cell_sentences", "taxis", "stands", "indexed_points"]


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_query_matches_reference(spark, folder, name):
    path, con = folder
    df = getattr(Q, name)(spark, path)
    res = con.execute(reference_sql.ALL[name])
    assert df.columns == [d[0] for d in res.description]
    assert _rows(df.collect()) == _rows(res.fetchall())
