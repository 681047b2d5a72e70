"""Classification metrics over (label, prediction) pairs, as aggregations.

Per-class counts come from one grouped pass: every pair contributes a
``support`` row for its label and a ``predicted`` row for its prediction.
Support-weighted scores are then sums over the (small) per-class table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(pairs: DataFrame, label: str = "label_id", predicted: str = "predicted_id") -> DataFrame:
    """``class_id, support, predicted, tp`` for every id that is a label or a prediction."""
    hit = (F.col(label) == F.col(predicted)) & F.col(predicted).isNotNull()
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col(label).alias("class_id"), F.lit(1).alias("s"), F.lit(0).alias("p"), hit.cast("int").alias("t")),
                F.struct(F.col(predicted).alias("class_id"), F.lit(0).alias("s"), F.lit(1).alias("p"), F.lit(0).alias("t")),
            )
        ).alias("x")
    ).where(F.col("x.class_id").isNotNull())
    return sides.groupBy(F.col("x.class_id").cast("int").alias("class_id")).agg(
        F.sum("x.s").cast("bigint").alias("support"),
        F.sum("x.p").cast("bigint").alias("predicted"),
        F.sum("x.t").cast("bigint").alias("tp"),
    )


def evaluation_metrics(counts: DataFrame) -> DataFrame:
    """One row: ``n_test, accuracy, weighted_precision, weighted_recall, weighted_f1``."""
    s, p, t = F.col("support"), F.col("predicted"), F.col("tp")
    prec = F.when(p > 0, t / p).otherwise(F.lit(0.0))
    f1 = F.when(s + p > 0, 2 * t / (s + p)).otherwise(F.lit(0.0))
    agg = counts.agg(
        F.sum(s).alias("n"),
        F.sum(t).alias("tp"),
        F.sum(s * prec).alias("wp"),
        F.sum(s * f1).alias("wf"),
    )
    n = F.col("n")
    acc = F.try_divide(F.col("tp").cast("double"), n)
    return agg.select(
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_test"),
        acc.alias("accuracy"),
        F.try_divide(F.col("wp"), n).alias("weighted_precision"),
        acc.alias("weighted_recall"),
        F.try_divide(F.col("wf"), n).alias("weighted_f1"),
    )


def per_class_report(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``class_id, token, support, precision, recall, f1`` per class."""
    s, p, t = F.col("support"), F.col("predicted"), F.col("tp")
    named = counts.join(vocab.select(F.col("token_id").alias("class_id"), "token"), "class_id", "left")
    return named.select(
        "class_id",
        "token",
        "support",
        F.when(p > 0, t / p).otherwise(F.lit(0.0)).alias("precision"),
        F.when(s > 0, t / s).otherwise(F.lit(0.0)).alias("recall"),
        F.when(s + p > 0, 2 * t / (s + p)).otherwise(F.lit(0.0)).alias("f1"),
    )


def topk_hit_rate(ranked: DataFrame, labels: DataFrame, max_k: int = 5) -> DataFrame:
    """Share of masks whose label is within ranks 1..k, for k = 1..max_k.

    ``ranked``: ``trip_id, rank, token_id``; ``labels``: ``trip_id, label_id``.
    Each mask contributes the rank of its label (if found); one aggregate
    counts the hits at every k.
    """
    hit_rank = ranked.join(labels, "trip_id").where(F.col("token_id") == F.col("label_id")).groupBy("trip_id").agg(F.min("rank").alias("hit"))
    n_test = labels.count()
    hits = hit_rank.agg(*[F.sum(F.when(F.col("hit") <= k, 1).otherwise(0)).alias(f"h{k}") for k in range(1, max_k + 1)])
    per_k = hits.select(F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("hits")) for k in range(1, max_k + 1)])).alias("x"))
    return per_k.select(
        F.col("x.k").cast("int").alias("k"),
        F.try_divide(F.coalesce(F.col("x.hits"), F.lit(0)).cast("double"), F.lit(n_test).cast("double")).alias("hit_rate"),
    )
