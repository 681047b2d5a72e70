"""How far to trust the cells that the context model fills in.

Every position with two neighbours is hidden in turn and guessed by a model of
all other trips.  No model is fitted anew for that: the guess comes from the
counts of all trips less the trip's own.  A trip's own counts touch only the
few cells it visited in a context.  The best of the others is the first one in
the context's order of cells that the trip did not visit there.

So trips that visited the same cells equally often in a context get the same
guess there.  They are counted together, and the guess is made once for them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import materialize
from .context_model import UNUSED

CONTEXT = ["l", "r"]
#: Trips whose contexts are counted at once.
SLICE = 2_000
VISITS = "l string, r string, cell string, own long, visited long, after_l long, before_r long"


def _per_trip(trip: np.ndarray, l: np.ndarray, r: np.ndarray, cell: np.ndarray, base: int, prints: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct cells of each trip and context: (trip and ``l`` in one number, ``r``, cell, visits, print of all the context's visits)."""
    first, second = trip * base + l, r * base + cell
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    begin = np.flatnonzero(np.append(True, (np.diff(first) != 0) | (np.diff(second) != 0))[: len(first)])
    own = np.diff(np.append(begin, len(first)))
    first, r, cell = first[begin], second[begin] // base, second[begin] % base
    begin = np.flatnonzero(np.append(True, (np.diff(first) != 0) | (np.diff(r) != 0))[: len(first)])
    mixed = (prints[cell] ^ (own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    sums = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), begin) if len(begin) else mixed
    return first, r, cell, own, np.repeat(sums, np.diff(np.append(begin, len(first)))).view(np.int64)


def _visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each trip visited which cell in each context.

    A context is both neighbours, or one of them with the other one unused.
    ``visited`` tells apart what trips visited in it.  With both neighbours,
    ``after_l`` and ``before_r`` are that for either one alone.  With none, the
    visits of many trips are counted together.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            trips = batch.column("cells").slice(at, SLICE)
            coded = trips.flatten().dictionary_encode()
            tokens, cell = coded.dictionary.cast(pa.string()), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            if not len(cell):
                continue
            none, base = len(tokens), len(tokens) + 1
            prints = np.array([int.from_bytes(blake2b(t.encode(), digest_size=8).digest(), "little") for t in tokens.to_pylist()], np.uint64)
            trip = np.repeat(np.arange(len(trips)), pc.fill_null(pc.list_value_length(trips), 0).to_numpy(zero_copy_only=False))
            # A position and the next one of the same trip.
            this = np.flatnonzero(trip[1:] == trip[:-1])
            middle = this[1:][np.diff(this) == 1]
            unused = np.full(len(this), none)
            count = lambda at, l, r: _per_trip(trip[at], l, r, cell[at], base, prints)
            both = count(middle, cell[middle - 1], cell[middle + 1])
            left, right = count(this + 1, cell[this], unused), count(this, cell[this + 1], unused)
            after_l = left[4][np.searchsorted(left[0], both[0])]
            before_r = right[4][np.searchsorted(right[0], both[0] // base * base + both[1])]
            n = np.bincount(cell, minlength=none)
            zero = lambda rows: np.zeros(len(rows), np.int64)
            parts = [
                (both[0] % base, *both[1:], after_l, before_r),
                (left[0] % base, *left[1:], zero(left[0]), zero(left[0])),
                (right[1], right[0] % base, *right[2:], zero(right[0]), zero(right[0])),
                (np.full(none, none), np.full(none, none), np.arange(none), n, *[zero(n)] * 3),
            ]
            columns = [np.concatenate(c) for c in zip(*parts)]
            names = pa.concat_arrays([tokens, pa.array([UNUSED])])
            yield pa.RecordBatch.from_arrays([*(names.take(pa.array(c)) for c in columns[:3]), *map(pa.array, columns[3:])], ["l", "r", "cell", "own", "visited", "after_l", "before_r"])


def _guesses(own: DataFrame, ranked: DataFrame) -> DataFrame:
    """The best cell by the counts of all other trips, for trips with the same visits in a context: ``l, r, visited, guess``."""
    rest = F.col("n") - F.col("own")
    candidate = lambda n: F.struct((-n).alias("n"), (-F.col("common")).alias("common"), F.col("cell").alias("cell"))
    alike = [*CONTEXT, "visited"]
    touched = own.join(ranked, [*CONTEXT, "cell"]).withColumn("_nth", F.row_number().over(Window.partitionBy(*alike).orderBy("place")))
    trips = touched.groupBy(*alike).agg(
        F.min(F.when(rest > 0, candidate(rest))).alias("_touched"),
        F.coalesce(F.min(F.when(F.col("place") != F.col("_nth"), F.col("_nth"))), F.count("*") + 1).cast("int").alias("place"),
    )
    others = ranked.select(*CONTEXT, "place", candidate(F.col("n")).alias("_other"))
    best = trips.join(others, [*CONTEXT, "place"], "left").withColumn("_best", F.least("_touched", "_other"))
    return best.where(F.col("_best").isNotNull()).select(*alike, F.col("_best.cell").alias("guess"))


def fill_trust(cells: DataFrame) -> DataFrame:
    """For each cell, how often it is right where the model names it: ``cell, n_visits, n_guessed, n_correct, trust``.

    ``cells``: ``trip_id, cells``, one row per trip.  ``n_visits`` counts the
    hidden positions in a cell and ``n_guessed`` those where it is the guess.
    ``trust`` is null for cells that are never guessed.  Cells seen between
    both neighbours come before those seen after the left one, and these before
    those seen before the right one.
    """
    alike = cells.select("cells").mapInArrow(_visits, VISITS).groupBy(*CONTEXT, "visited", "cell", "own")
    # Where only one trip has been between two cells, the smallest value is that trip's.
    own = materialize(alike.agg(F.count("*").alias("trips"), F.min("after_l").alias("after_l"), F.min("before_r").alias("before_r")))
    with_left, with_right = F.col("l") != UNUSED, F.col("r") != UNUSED
    visits = F.sum(F.col("own") * F.col("trips"))

    # Busy cells have small ids, so their frequency and then their name put cells in the order of ids.
    common = own.where(~with_left & ~with_right).groupBy("cell").agg(visits.alias("common"))
    total = own.where(with_left | with_right).groupBy(*CONTEXT, "cell").agg(visits.alias("n")).join(common, "cell")
    order = Window.partitionBy(*CONTEXT).orderBy(F.desc("n"), F.desc("common"), "cell")
    ranked = materialize(total.withColumn("place", F.row_number().over(order)))

    hidden = own.where(with_left & with_right)
    between = materialize(hidden.join(_guesses(hidden, ranked.where(with_left & with_right)), [*CONTEXT, "visited"], "left"))
    # No other trip has been between these neighbours, so one of them must do.
    alone = between.where(F.col("guess").isNull())
    after, before = alone.select("l", F.lit(UNUSED).alias("r"), F.col("after_l").alias("visited")), alone.select(F.lit(UNUSED).alias("l"), "r", F.col("before_r").alias("visited"))
    wanted = own.where(with_left != with_right).join(after.union(before).distinct(), [*CONTEXT, "visited"], "left_semi")
    guesses = materialize(_guesses(wanted, ranked.where(with_left != with_right)))
    left = guesses.where(with_left).select("l", F.col("visited").alias("after_l"), F.col("guess").alias("_left"))
    right = guesses.where(with_right).select("r", F.col("visited").alias("before_r"), F.col("guess").alias("_right"))
    by_one = alone.join(left, ["l", "after_l"], "left").join(right, ["r", "before_r"], "left").withColumn("guess", F.coalesce("_left", "_right"))
    n = (F.col("own") * F.col("trips")).alias("n")
    guessed = between.where(F.col("guess").isNotNull()).select("cell", n, "guess").union(by_one.select("cell", n, "guess"))

    nothing = F.lit(0).cast("long")
    as_visit = F.struct("cell", F.col("n").alias("n_visits"), nothing.alias("n_guessed"), nothing.alias("n_correct"))
    correct = F.when(F.col("guess") == F.col("cell"), F.col("n")).otherwise(nothing)
    as_guess = F.struct(F.col("guess").alias("cell"), nothing.alias("n_visits"), F.col("n").alias("n_guessed"), correct.alias("n_correct"))
    counted = guessed.select(F.inline(F.array(as_visit, as_guess))).where(F.col("cell").isNotNull()).groupBy("cell")
    sums = counted.agg(*(F.sum(c).alias(c) for c in ("n_visits", "n_guessed", "n_correct")))
    return sums.withColumn("trust", F.try_divide("n_correct", "n_guessed"))
