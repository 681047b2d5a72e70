"""Iterative graph algorithms on the cell transition graph, as DataFrame loops.

Both algorithms keep the graph as an edge table and run a short loop of
joins and grouped aggregates on the cluster; only convergence scalars reach
the driver.  Each iteration's result is checkpointed to the session's shared
checkpoint folder, which cuts the lineage so a lost executor recomputes one
iteration, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each node with the smallest node of its undirected component.

    ``nodes``: column ``node``; ``edges``: columns ``a, b`` (any direction).
    Uses the alternating large-star / small-star algorithm: the edge list
    shrinks towards one star per component, rooted at its smallest node, in
    a logarithmic number of rounds.  Returns ``node, component, size``.
    """
    e = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct()
    e = _checkpoint(e)
    for _ in range(max_rounds):
        e = _checkpoint(_small_star(_large_star(e)))
        bigs = e.select(F.col("big").alias("node")).distinct()
        not_root = e.join(bigs, e["small"] == bigs["node"], "left_semi").limit(1).count()
        fan = e.groupBy("big").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).limit(1).count()
        if not_root == 0 and fan == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    parent = e.select(F.col("big").alias("node"), F.col("small").alias("component"))
    labelled = nodes.select("node").distinct().join(parent, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", F.col("size").cast("bigint"))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = e.select(F.col("big").alias("u"), F.col("small").alias("v")).unionByName(e.select(F.col("small").alias("u"), F.col("big").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("big"), F.col("m").alias("small"))
    return out.where(F.col("big") != F.col("small")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    m = e.groupBy("big").agg(F.min("small").alias("m"))
    moved = e.join(m, "big").select(F.col("small").alias("x"), F.col("m").alias("y")).where(F.col("x") != F.col("y"))
    own = m.select(F.col("big").alias("x"), F.col("m").alias("y"))
    both = moved.unionByName(own)
    return both.select(F.greatest("x", "y").alias("big"), F.least("x", "y").alias("small")).where(F.col("big") != F.col("small")).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500, checkpoint_every: int = 5) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``edges``: ``src, dst, w``.  Nodes are every ``src`` and ``dst``.  Each
    iteration is one join of edge shares with the current ranks and one
    grouped sum; the dangling mass is ``1 - sum(incoming)``, the only scalar
    brought to the driver per iteration.  Every ``checkpoint_every``
    iterations the ranks are checkpointed (cutting the lineage) and the L1
    change since the previous checkpoint is tested against ``tol``.
    Returns ``node, rank``.
    """
    nodes = _checkpoint(edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    share = _checkpoint(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")))
    ranks = _checkpoint(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    anchor = ranks
    cached = []
    for it in range(1, max_iter + 1):
        incoming = share.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        spread = nodes.join(incoming.withColumnRenamed("dst", "node"), "node", "left").select("node", F.coalesce("_in", F.lit(0.0)).alias("_in")).persist()
        cached.append(spread)
        s = spread.agg(F.sum("_in")).first()[0] or 0.0
        base = (1.0 - damping) / n + damping * (1.0 - s) / n
        ranks = spread.select("node", (F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank"))
        if it % checkpoint_every == 0:
            ranks = _checkpoint(ranks)
            for df in cached:
                df.unpersist()
            cached = []
            delta = ranks.join(anchor.withColumnRenamed("rank", "_old"), "node").agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            anchor = ranks
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError("PageRank did not converge")
    return ranks
