"""Exact top-k search by inner product with the threshold algorithm.

Candidates are dealt into groups, and each group keeps one list per dimension,
sorted by value.  For a query the lists are read from their best end, all to
the same depth; every vector met is scored in full.  The values at that depth
bound the score of all vectors not met yet, so reading stops once the bound is
below the k-th score.  The best of all groups are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors of a group, most queries that meet it at once, and the size down to which groups are split for parallelism.
GROUP_VECTORS, GROUP_QUERIES, LEAST_VECTORS = 8192, 2048, 512
#: Depth first read from each list; it doubles from then on.
FIRST_DEPTH = 16


class SortedLists:
    """Vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # By id, so that of equal scores the first is the one to keep.
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(-self.vectors, axis=0, kind="stable")

    def best(self, query: np.ndarray, k: int, own: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best vectors other than ``own``, best first, ties to smaller ids."""
        n, used = len(self.ids), np.flatnonzero(query)
        forward = query[used] > 0
        seen = np.zeros(n, bool)
        scores = np.full(n, -np.inf)
        at, to = 0, min(n, FIRST_DEPTH) if len(used) else n
        while at < n:
            depth = np.arange(at, to)[:, None]
            met = np.zeros(n, bool)
            met[self.lists[np.where(forward, depth, n - 1 - depth), used] if len(used) else slice(None)] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            scores[new] = self.vectors[new] @ query
            if own is not None:
                scores[self.ids == own] = -np.inf
            if k < n:
                last = self.lists[np.where(forward, to - 1, n - to), used]
                if self.vectors[last, used] @ query[used] < np.partition(scores, n - k)[n - k]:
                    break
            at, to = to, min(n, 2 * to)
        top = np.lexsort((self.ids, -scores))[:k]
        top = top[scores[top] > -np.inf]
        return self.ids[top], scores[top]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of numbers; shorter ones end in zeros."""
    rows = column.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width))
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def whole_numbers(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``floor(scale * x)`` of each component; vectors that are null or hold null or non-finite components are left out."""
    x = F.col(vector_col).cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & F.forall(x, finite)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, other than the query itself.

    ``is_query`` is a condition on ``vec_id``.  Returns ``query_id, rank,
    vec_id, score``; ties go to the smaller id.  A query has fewer than ``k``
    rows only if there are fewer candidates.  Rows that share an id count as
    the same vector's, and never as each other's neighbours.
    """
    rows = whole_numbers(vectors, scale, id_col, vector_col)
    n = rows.count()
    parallel = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(-(-n // GROUP_VECTORS), min(parallel, -(-n // LEAST_VECTORS)), 1)
    queries = rows.where(is_query)
    shares = max(1, -(-queries.count() // GROUP_QUERIES))
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    # Each group of candidates meets each share of the queries once.
    left = rows.select("*", dealt(groups).alias("group"), numbers(shares).alias("share"))
    right = queries.select("*", dealt(shares).alias("share"), numbers(groups).alias("group"))

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if candidates.num_rows and wanted.num_rows:
            width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max()) for t in (candidates, wanted))
            lists = SortedLists(candidates.column("vec_id").to_numpy(), _matrix(candidates.column("vector"), width))
            for own, query in zip(wanted.column("vec_id").to_pylist(), _matrix(wanted.column("vector"), width)):
                ids, scores = lists.best(query, k, own)
                found.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = left.groupBy("group", "share").cogroup(right.groupBy("group", "share")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
