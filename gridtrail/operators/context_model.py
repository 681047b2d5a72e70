"""A distributed back-off count model that fills a hidden cell from its neighbours.

The model learns, from train trips, how often each token appears between a
left and a right neighbour.  Counts are kept at four back-off levels:

* level 0: left id ``l`` at distance ``dl`` and right id ``r`` at distance ``dr``;
* level 1: left id only; level 2: right id only; level 3: no context.

Trip ends are padded with ``[CLS]`` (2) on the left and ``[SEP]`` (3) on the
right.  Fitting is one ``explode`` of context keys per position and one
grouped count (with map-side partial aggregation, which absorbs hot keys).
Prediction joins masks to per-context top-k tables, so no mask ever meets a
whole level-3 table and no per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vocab import CLS_ID, RESERVED_TOKENS, SEP_ID, lookup_ids

CLS_TOKEN, SEP_TOKEN = RESERVED_TOKENS[CLS_ID], RESERVED_TOKENS[SEP_ID]
#: Stands in the key columns that a level does not use while contexts are counted as tokens.
UNUSED = ""

MODEL_COLUMNS = ["level", "l", "dl", "r", "dr", "token_id", "n"]


def context_offsets(max_gap: int) -> list[tuple[int, int, int]]:
    """The ``(level, dl, dr)`` keys each target is counted under (-1 = unused)."""
    keys = [(0, dl, dr) for dl in range(1, max_gap + 1) for dr in range(1, max_gap + 1) if dl + dr - 1 <= max_gap]
    keys += [(1, dl, -1) for dl in range(1, max_gap + 1)]
    keys += [(2, -1, dr) for dr in range(1, max_gap + 1)]
    keys.append((3, -1, -1))
    return keys


def with_neighbours(rows: DataFrame, col: str, begin, end, reach: int, weight: Column | None = None) -> DataFrame:
    """One row for each element of array ``col``: ``w`` and the struct ``z`` of the element ``t`` and its neighbours.

    ``l1, r1, l2, ...`` up to ``reach`` are the elements so far to the left and
    right, in an array padded with ``begin`` and ``end``; null beyond those.
    The neighbours are shifted copies of the padded array, zipped with the
    elements and exploded once, so no lambda runs per element.
    """
    kind = dict(rows.dtypes)[col].removeprefix("array<").removesuffix(">")
    values, n = F.col(col), F.size(col)
    ext = F.concat(F.array(F.lit(begin)), values, F.array(F.lit(end)))
    beyond = lambda k: F.array_repeat(F.lit(None).cast(kind), F.lit(k))
    cols = {"t": values}
    for d in range(1, reach + 1):
        # Left neighbour at distance d of element j (0-based) is ext[j + 1 - d].
        cols[f"l{d}"] = F.slice(F.concat(beyond(d - 1), ext), 1, n)
        # Right neighbour at distance d is ext[j + 1 + d].
        cols[f"r{d}"] = F.slice(F.concat(ext, beyond(d - 1)), d + 2, n)
    weight = F.lit(1) if weight is None else weight
    return rows.where(n > 0).select(weight.alias("w"), F.explode(F.arrays_zip(*[c.alias(k) for k, c in cols.items()])).alias("z"))


def count_contexts(rows: DataFrame, col: str, begin, end, unused, max_gap: int = 1, weight: Column | None = None) -> DataFrame:
    """Count targets per context key: ``level, l, dl, r, dr, target, n``.

    ``col`` holds one trip's tokens or ids, whole or already cut.  Each is a
    target; a key whose neighbour would lie beyond ``begin`` or ``end`` is
    skipped.  ``unused`` fills the key columns that a level does not use.  With
    ``weight`` every target of a row counts as much as that column says, which
    may be negative.  Each target emits its keys from a plain array of structs,
    so the whole count stays in generated code.

    Only the keys with both neighbours are counted from the trips.  Every
    target has a neighbour at distance 1 on either side, if only ``begin`` or
    ``end``, so the other levels are sums of those counts.
    """
    kind = dict(rows.dtypes)[col].removeprefix("array<").removesuffix(">")
    zipped = with_neighbours(rows, col, begin, end, max_gap, weight)

    def key(level: int, l: Column, dl: int, r: Column, dr: int) -> Column:
        return F.struct(F.lit(level).alias("level"), l.cast(kind).alias("l"), F.lit(dl).alias("dl"), r.cast(kind).alias("r"), F.lit(dr).alias("dr"))

    names = ["level", "l", "dl", "r", "dr", "target"]
    both = [key(0, F.col(f"z.l{dl}"), dl, F.col(f"z.r{dr}"), dr) for level, dl, dr in context_offsets(max_gap) if level == 0]
    keyed = zipped.select("w", F.col("z.t").alias("target"), F.explode(F.array(*both)).alias("k")).where(F.col("k.l").isNotNull() & F.col("k.r").isNotNull())
    counted = keyed.groupBy("k.level", "k.l", "k.dl", "k.r", "k.dr", "target").agg(F.sum("w").cast("bigint").alias("n")).select(*names, "n")

    none, next_left, next_right = F.lit(unused), F.col("dl") == 1, F.col("dr") == 1
    one_side = [
        F.when(next_right, F.struct(F.lit(1).alias("level"), F.col("l"), F.col("dl"), none.cast(kind).alias("r"), F.lit(-1).alias("dr"))),
        F.when(next_left, F.struct(F.lit(2).alias("level"), none.cast(kind).alias("l"), F.lit(-1).alias("dl"), F.col("r"), F.col("dr"))),
        F.when(next_left & next_right, key(3, none, -1, none, -1)),
    ]
    fewer = counted.select("target", "n", F.explode(F.array(*one_side)).alias("k")).where(F.col("k").isNotNull())
    summed = fewer.groupBy("k.level", "k.l", "k.dl", "k.r", "k.dr", "target").agg(F.sum("n").cast("bigint").alias("n"))
    return counted.unionByName(summed.select(*names, "n"))


def fit_context_model(examples: DataFrame, max_gap: int = 1, ids_col: str = "input_ids") -> DataFrame:
    """Count targets per context key: ``level, l, dl, r, dr, token_id, n``.

    ``examples`` holds one encoded (already truncated) train trip per row.
    """
    counts = count_contexts(examples, ids_col, CLS_ID, SEP_ID, -1, max_gap).withColumnRenamed("target", "token_id")
    return counts.select(*[F.col(c).cast("bigint" if c == "n" else "int").alias(c) for c in MODEL_COLUMNS])


def contexts_to_ids(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Replace the tokens of :func:`count_contexts` by ids, after counting: ``level, l, dl, r, dr, token_id, n``.

    Unused key columns (``''``) become -1 and unknown tokens the unknown id,
    under which their counts are added up.
    """
    named = counts
    for token, found in (("l", "_l"), ("r", "_r"), ("target", "token_id")):
        named = lookup_ids(named.withColumn(token, F.when(F.col(token) != UNUSED, F.col(token))), vocab, token, found)
    ids = [F.col("level"), F.coalesce("_l", F.lit(-1)).alias("l"), F.col("dl"), F.coalesce("_r", F.lit(-1)).alias("r"), F.col("dr"), F.col("token_id")]
    summed = named.select(*ids, "n").groupBy("level", "l", "dl", "r", "dr", "token_id").agg(F.sum("n").alias("n"))
    return summed.select(*[F.col(c).cast("bigint" if c == "n" else "int").alias(c) for c in MODEL_COLUMNS])


def contexts_to_tokens(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """The counts of a model with tokens for ids: ``level, left, dl, right, dr, token, n``; unused keys are ``''``."""
    names = lambda c, out: vocab.select(F.col("token_id").alias(c), F.col("token").alias(out))
    named = counts.join(names("token_id", "token"), "token_id", "left").join(names("l", "left"), "l", "left").join(names("r", "right"), "r", "left")
    return named.select("level", F.coalesce("left", F.lit(UNUSED)).alias("left"), "dl", F.coalesce("right", F.lit(UNUSED)).alias("right"), "dr", "token", "n")


def fit_on_tokens(rows: DataFrame, vocab: DataFrame, max_gap: int = 1, tokens_col: str = "tokens") -> DataFrame:
    """:func:`fit_context_model` for trips that are still tokens.

    Contexts are counted as tokens first, so only distinct ones meet the
    vocabulary and no trip is taken apart and put together again.
    """
    return contexts_to_ids(count_contexts(rows, tokens_col, CLS_TOKEN, SEP_TOKEN, UNUSED, max_gap), vocab)


def model_summary(model: DataFrame) -> DataFrame:
    """Per level: distinct contexts, rows and observations."""
    return (
        model.groupBy("level")
        .agg(
            F.count_distinct("l", "dl", "r", "dr").alias("n_contexts"),
            F.count(F.lit(1)).alias("n_entries"),
            F.sum("n").alias("n_observations"),
        )
        .select(F.col("level").cast("int"), "n_contexts", "n_entries", F.col("n_observations").cast("bigint"))
    )


CANDIDATE = "struct<level:int,n:bigint,token_id:int,score:double>"


def _top_per_context(rows: DataFrame, ctx: list[str], level: int, k: int) -> DataFrame:
    """Per context key: the ``k`` best tokens as an array, scored by the context total.

    For ``k = 1`` this is one hash aggregate (partial aggregation per task):
    the best token is the maximum of ``(n, -token_id)``.  Larger ``k`` ranks
    tokens in a window per context.
    """
    if k == 1:
        best = rows.groupBy(*ctx).agg(
            F.sum("n").alias("_total"),
            F.max(F.struct(F.col("n").cast("bigint").alias("n"), (-F.col("token_id")).alias("neg"))).alias("_b"),
        )
        cand = F.struct(
            F.lit(level).alias("level"),
            F.col("_b.n").alias("n"),
            (-F.col("_b.neg")).cast("int").alias("token_id"),
            (F.col("_b.n") / F.col("_total")).alias("score"),
        )
        return best.select(*ctx, F.array(cand).alias(f"_c{level}"))
    w_total = Window.partitionBy(*ctx)
    w_rank = Window.partitionBy(*ctx).orderBy(F.col("n").desc(), F.col("token_id"))
    ranked = rows.withColumn("_total", F.sum("n").over(w_total)).withColumn("_rk", F.row_number().over(w_rank)).where(F.col("_rk") <= k)
    cand = F.struct(
        F.lit(level).alias("level"),
        F.col("n").cast("bigint").alias("n"),
        F.col("token_id").cast("int").alias("token_id"),
        (F.col("n") / F.col("_total")).alias("score"),
    )
    return ranked.groupBy(*ctx).agg(F.collect_list(cand).alias(f"_c{level}"))


def _global_top(rows: DataFrame, k: int) -> Column:
    """The ``k`` best level-3 tokens as one array value, scored by the level total.

    A scalar subquery over one row: the distributed top-k keeps ``k`` rows per
    task, the level total is a global sum, and the two meet in a single
    aggregate, so every context shares the result without a join.
    """
    best = rows.orderBy(F.col("n").desc(), F.col("token_id")).limit(k).select("n", "token_id", F.lit(None).cast("bigint").alias("_all"))
    total = rows.agg(F.sum("n").alias("_all")).select(F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("int").alias("token_id"), "_all")
    both = best.unionByName(total)
    one = both.agg(
        F.collect_list(F.when(F.col("_all").isNull(), F.struct(F.col("n").cast("bigint").alias("n"), F.col("token_id").cast("int").alias("token_id")))).alias("_best"),
        F.max("_all").alias("_total"),
    )
    scored = one.select(
        F.transform(
            "_best",
            lambda c: F.struct(F.lit(3).alias("level"), c["n"].alias("n"), c["token_id"].alias("token_id"), (c["n"] / F.col("_total")).alias("score")),
        ).alias("_c3")
    )
    return scored.scalar()


def _best_first(candidates: Column, k: int) -> Column:
    """Keep each token at its first (lowest-level) entry, order, and cut to ``k``."""
    ordered = F.array_sort(
        candidates,
        lambda a, b: F.when(a["level"] != b["level"], a["level"] - b["level"])
        .when(a["n"] != b["n"], F.when(a["n"] > b["n"], -1).otherwise(1))
        .otherwise(a["token_id"] - b["token_id"]),
    )
    unique = F.filter(ordered, lambda c, i: ~F.exists(F.slice(ordered, 1, i), lambda p: p["token_id"] == c["token_id"]))
    return F.slice(unique, 1, k)


def rank_candidates(contexts: DataFrame, model: DataFrame, k: int = 5, levels: tuple[int, ...] = (0, 1, 2, 3)) -> DataFrame:
    """Top-``k`` candidates for each distinct context ``(l, dl, r, dr)``.

    Predictions depend only on the context, so each distinct context is ranked
    once and callers join the result back to their rows.  Each candidate
    token is kept at its lowest level and ordered by ``(level, n desc,
    token_id)``.  Returns ``l, dl, r, dr, rank, token_id, level, score``.
    """
    keys = ["l", "dl", "r", "dr"]
    q = contexts.select(*keys).distinct()
    parts = []
    if 0 in levels:
        t0 = _top_per_context(model.where(F.col("level") == 0), keys, 0, k)
        q = q.join(t0, keys, "left")
        parts.append(F.coalesce("_c0", F.array().cast(f"array<{CANDIDATE}>")))
    if 1 in levels:
        t1 = _top_per_context(model.where(F.col("level") == 1), ["l", "dl"], 1, k)
        q = q.join(t1, ["l", "dl"], "left")
        parts.append(F.coalesce("_c1", F.array().cast(f"array<{CANDIDATE}>")))
    if 2 in levels:
        t2 = _top_per_context(model.where(F.col("level") == 2), ["r", "dr"], 2, k)
        q = q.join(t2, ["r", "dr"], "left")
        parts.append(F.coalesce("_c2", F.array().cast(f"array<{CANDIDATE}>")))
    if 3 in levels:
        q = q.withColumn("_c3", _global_top(model.where(F.col("level") == 3), k))
        parts.append(F.coalesce("_c3", F.array().cast(f"array<{CANDIDATE}>")))
    best = q.select(*keys, _best_first(F.concat(*parts), k).alias("_best"))
    out = best.select(*keys, F.posexplode("_best").alias("_pos", "c"))
    return out.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("c.token_id").alias("token_id"),
        F.col("c.level").alias("level"),
        F.col("c.score").alias("score"),
    )


def mask_contexts(masks: DataFrame) -> DataFrame:
    """Masks with their adjacent-neighbour context ``l, dl, r, dr`` added.

    ``masks`` needs ``left_id`` and ``right_id`` (null beyond the ends, which
    become ``[CLS]`` and ``[SEP]``).
    """
    return masks.select(
        "*",
        F.coalesce("left_id", F.lit(CLS_ID)).cast("int").alias("l"),
        F.lit(1).alias("dl"),
        F.coalesce("right_id", F.lit(SEP_ID)).cast("int").alias("r"),
        F.lit(1).alias("dr"),
    )


def fill_mask(masks: DataFrame, model: DataFrame, vocab: DataFrame, k: int = 5) -> DataFrame:
    """``trip_id, rank, token_id, token, level, score`` for the ``k`` best fills of each mask."""
    ctx = mask_contexts(masks).select("trip_id", "l", "dl", "r", "dr")
    ranked = rank_candidates(ctx, model, k)
    named = ctx.join(ranked, ["l", "dl", "r", "dr"]).join(vocab.select("token_id", "token"), "token_id", "left")
    return named.select("trip_id", "rank", "token_id", "token", "level", "score")


def top_prediction(masks: DataFrame, model: DataFrame) -> DataFrame:
    """The masks with ``predicted_id`` added: the rank-1 fill (null if no candidate)."""
    ctx = mask_contexts(masks)
    best = rank_candidates(ctx, model, 1).select("l", "dl", "r", "dr", F.col("token_id").alias("predicted_id"))
    return ctx.join(best, ["l", "dl", "r", "dr"], "left").drop("l", "dl", "r", "dr")
