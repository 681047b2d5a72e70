"""Group near copies by SimHash fingerprints, found exactly through vantage-point trees.

A text's fingerprint holds the majority of each bit over the hashes of its
word shingles.  Similar texts get fingerprints that differ in few bits.

Fingerprints are divided by their distance from a chosen one, the vantage
point: near ones go to the inner branch, far ones to the outer branch.  By the
triangle inequality two fingerprints that differ in at most ``r`` bits have
distances that differ by at most ``r``, so only those in a boundary layer
``r`` wide need to go to both branches for every close pair to meet in a leaf.

The tree's upper part is grown from a sample of bounded size and deals all
fingerprints into overlapping shards.  Each shard is a task that grows the
rest of the tree over all of its fingerprints and compares those in a leaf.
Of each connected set in a leaf only a spanning star leaves the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.llm import text_arrays as ta
from gridtrail.llm.storage import stored
from gridtrail.operators.graph import connected_components

#: Fingerprints from which the upper part of the tree is grown, at most.
SAMPLED = 262_144
#: Fingerprints of the sample that each shard should have at least.
SAMPLED_PER_SHARD = 64
#: Fingerprints that each shard should have, copies in boundary layers not counted.
PER_SHARD = 4096
#: Up to so many fingerprints are compared all with all.
LEAF = 256
#: Vantage points tried for each branching.
TRIED = 5


def shingle_votes(data: np.ndarray, offsets: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The fingerprint of each text: bits set in over half of its shingles' XXH64 hashes."""
    starts, ends, words = ta.word_spans(data, offsets)
    if not len(starts):
        return np.zeros(len(offsets) - 1, np.uint64)
    # Words in a row with one space between them, so that a shingle is one piece of this text.
    keep = np.zeros(len(data) + 1, np.int8)
    keep[starts] += 1
    keep[ends] -= 1
    inside = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    lengths = ends - starts
    at = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int(at[-1] + lengths[-1]), 32, np.uint8)
    joined[np.repeat(at - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))] = data[inside]
    n_words = np.diff(words)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    first = np.concatenate([ta.window_starts(words, size), words[short]])
    last = np.concatenate([first[: len(first) - len(short)] + size, words[short + 1]]) - 1
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], seed) for a, b in zip(at[first].tolist(), (at[last] + lengths[last]).tolist())), np.uint64, len(first))
    count = np.where(n_words >= size, n_words - size + 1, (n_words > 0).astype(np.int64))
    some = np.flatnonzero(count)
    votes = np.empty((len(some), 64), np.int64)
    begin = (np.cumsum(count) - count)[some]
    for bit in range(64):
        votes[:, bit] = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), begin)
    prints = np.zeros(len(n_words), np.uint64)
    prints[some] = ((2 * votes > count[some, None]).astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return prints


def fingerprints(docs: DataFrame, size: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, print``: the 64-bit fingerprint of every whole text, ASCII letters in lower case.

    Shingles of ``size`` words count as often as they occur; a text with fewer
    words is one shingle.  A null text or one without words has fingerprint 0.
    """

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", 2 << 20):
            data, offsets = ta.text_bytes(batch.column("text"))
            prints = shingle_votes(ta.LOWER[data], offsets, size, seed)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(make, "doc_id long, print long")


def branching(prints: np.ndarray, differ: int) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that divide ``prints`` best, or None if neither branch would be smaller.

    Prints at most ``radius`` away go to the inner branch, those more than
    ``radius - differ`` away to the outer one.
    """
    best = None
    for vantage in prints[np.linspace(0, len(prints) - 1, TRIED).astype(np.int64)]:
        near = np.cumsum(np.bincount(np.bitwise_count(prints ^ vantage), minlength=65))
        inner = near[:64]
        outer = len(prints) - np.concatenate([np.zeros(differ, np.int64), near])[:64]
        larger = np.maximum(inner, outer)
        radius = int(np.argmin(larger))
        if larger[radius] < len(prints) and (best is None or larger[radius] < best[0]):
            best = int(larger[radius]), vantage, radius
    return best and best[1:]


def branches(prints: np.ndarray, vantage: np.uint64, radius: int, differ: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the prints in the inner and in the outer branch; those in the boundary layer are in both."""
    distance = np.bitwise_count(prints ^ vantage)
    return np.flatnonzero(distance <= radius), np.flatnonzero(distance + differ > radius)


class Shards:
    """The upper part of the tree, grown from a sample; its leaves are the shards."""

    def __init__(self, sample: np.ndarray, shards: int, differ: int):
        self.differ = differ
        self.nodes: list[tuple[np.uint64, int, int, int] | None] = [None]
        leaf, open_nodes = max(1, len(sample) // shards), [(0, sample)]
        while open_nodes:
            node, prints = open_nodes.pop()
            if len(prints) > leaf and (split := branching(prints, differ)):
                inner, outer = branches(prints, *split, differ)
                self.nodes[node] = *split, len(self.nodes), len(self.nodes) + 1
                open_nodes += [(len(self.nodes), prints[inner]), (len(self.nodes) + 1, prints[outer])]
                self.nodes += [None, None]

    def deal(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard with its prints."""
        open_nodes = [(0, prints)]
        while open_nodes:
            node, part = open_nodes.pop()
            if not len(part):
                continue
            if (split := self.nodes[node]) is None:
                yield node, part
                continue
            vantage, radius, inner, outer = split
            open_nodes += [(child, part[which]) for child, which in zip((inner, outer), branches(part, vantage, radius, self.differ))]


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest that it is connected with, by links between items ``a`` and ``b``."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if not (apart := x != y).any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def close_prints(prints: np.ndarray, differ: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``prints`` that chains of differences of at most ``differ`` bits connect."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    open_nodes = [np.sort(prints)]

    def compare(x: np.ndarray, y: np.ndarray) -> None:
        a, b = np.nonzero(np.bitwise_count(x[:, None] ^ y[None, :]) <= differ)
        apart = x[a] < y[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return
        both = np.unique(np.concatenate([x[a], y[b]]))
        root = smallest_linked(len(both), np.searchsorted(both, x[a]), np.searchsorted(both, y[b]))
        more = np.flatnonzero(root != np.arange(len(both)))
        found.append((both[more], both[root[more]]))

    while open_nodes:
        part = open_nodes.pop()
        if len(part) > LEAF and (split := branching(part, differ)):
            open_nodes += [part[which] for which in branches(part, *split, differ)]
            continue
        # Usually one block; more only where no vantage point divides the prints.
        blocks = [part[i : i + 1024] for i in range(0, len(part), 1024)]
        for i, x in enumerate(blocks):
            for y in blocks[i:]:
                compare(x, y)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    a, b = map(np.concatenate, zip(*found))
    both, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = smallest_linked(len(both), at[: len(a)], at[len(a) :])
    more = np.flatnonzero(root != np.arange(len(both)))
    return both[more], both[root[more]]


def close_links(prints: DataFrame, differ: int = 2) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``print``) that connect all that close pairs connect."""
    n = prints.count()
    shards = max(prints.sparkSession.sparkContext.defaultParallelism, n // PER_SHARD)
    share = min(1.0, min(SAMPLED, shards * SAMPLED_PER_SHARD * 4) / max(n, 1))
    # A hash decides who is in the sample, so a task that runs again takes the same.
    sample = prints.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < F.lit(math.ceil(share * (1 << 30)))).toArrow()
    sample = np.sort(sample.column("print").to_numpy().view(np.uint64))
    tree = Shards(sample, max(1, min(shards, len(sample) // SAMPLED_PER_SHARD)), differ)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, part in tree.deal(batch.column("print").to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), shard, np.int32)), pa.array(part.view(np.int64))], ["shard", "print"])

    def search(table: pa.Table) -> pa.Table:
        a, b = close_prints(table.column("print").to_numpy().view(np.uint64), differ)
        return pa.table([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return prints.mapInArrow(deal, "shard int, print long").groupBy("shard").applyInArrow(search, "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, size: int = 3, differ: int = 2, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id``: each document's fingerprint and the smallest id it is linked with.

    Documents link if their fingerprints differ in at most ``differ`` bits;
    ``component_id`` is the smallest id that links lead to.  One row per input
    row.  Texts without words all have fingerprint 0 and are linked like any
    others.  Rows with a null id are linked too, but no group is named after
    them unless it has no other id.  Other columns are not read.
    """
    made = stored(fingerprints(docs, size, seed, id_col, text_col), "fingerprints")
    # One row for each distinct fingerprint, however many copies a text has.
    first = stored(made.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = stored(close_links(first.select("print"), differ), "fingerprint-links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = connected_components(nodes, links).select(F.col("node").alias("print"), F.col("component").alias("group"))
    named = first.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    component = named.join(smallest, "group").select("print", "component_id")
    fingerprint = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return made.join(component, "print", "left").select("doc_id", fingerprint, "component_id")
