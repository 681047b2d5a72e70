"""Group documents whose sets of word shingles are similar, exactly.

A document's set is sketched in blocks: each shingle picks a block and flips
the bits of its hash there (exclusive or).  A shingle that only one of two sets
holds changes one block, so the number of blocks that differ never exceeds the
sets' symmetric difference.  Similar sets have a bounded difference for their
size band; with more blocks than that, some block must be equal.  Equal blocks
meet in a bucket.  A second sketch of single bits, whose Hamming distance is
also a lower bound of the symmetric difference, rules out most false pairs.  It
says little about large sets, but similar ones have many equal blocks, so pairs
with too few of them go as well.  The sets of the rest are compared in full.

Few documents that share a block are paired all with all; many are not.  Very
common blocks are skipped: a document with enough other blocks is sure to meet
each similar one there.  Documents without enough of them meet under their
rarest shingles instead.  Where many meet, they are compared with one leader;
only if they are not all connected by then is there another one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrail.llm import text_arrays as ta
from gridtrail.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from gridtrail.llm.storage import bucket_count, stored, unused_name
from gridtrail.operators.graph import connected_components

#: Shingle hashes have 48 bits; the bits above number a slice's documents.
BITS = np.uint64(48)
LOW = np.uint64((1 << 48) - 1)
#: Bits of a sketch block.
BLOCK_BITS = np.uint64(40)
BLOCK_LOW = np.uint64((1 << 40) - 1)
#: Up to so many documents that share a block are paired all with all.
FEW = 16
#: Turns with a new leader for larger groups; in the last one they, too, are paired all with all.
TURNS = 2
#: Bytes of text taken apart at once.
SLICE = 2 << 20
#: Keys that a task gathers before it sends them to their buckets, so that a bucket gets few rows from each task.
GATHERED = 1 << 20
#: 64-bit words of the bit sketch.
WORDS = 16
#: Up to so many ids of wanted documents are sent to all tasks (about 16 bytes each); more are joined by a shuffle.
SENT_IDS = 2_000_000
NO_ID = int(np.iinfo(np.int64).min)


@dataclass(frozen=True)
class Bands:
    """Size bands for a similarity of ``percent`` hundredths.

    A set's similar sets lie in its own band or a neighbouring one.  A band's
    sketch serves pairs whose smaller set is in it: ``differ`` is their largest
    symmetric difference, ``blocks`` the sketch's number of blocks.
    """

    first: np.ndarray
    differ: np.ndarray
    blocks: np.ndarray


@functools.cache
def size_bands(percent: int) -> Bands:
    first = [1]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 // percent + 1)
    largest = np.array(first[1:]) - 1
    differ = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
    return Bands(np.array(first[:-1]), differ, differ + differ // 4 + 2)


def shingle_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document ids of a slice, and its shingles as sorted values of document number and hash."""
    for batch in ta.slices(batches, "text", SLICE):
        for at in range(0, batch.num_rows, 65_536):
            part = batch.slice(at, 65_536)
            data, offsets = ta.text_bytes(part.column("text"))
            data = ta.LOWER[data]
            starts, ends, words = ta.word_spans(data, offsets)
            hashes, n_words = ta.word_hashes(data, starts, ends), np.diff(words)
            found, docs = [], []
            # A text with fewer words than a shingle is one shingle as a whole.
            for length in range(1, size + 1):
                which = np.flatnonzero(n_words == length) if length < size else None
                begin = words[which] if length < size else ta.window_starts(words, size)
                if len(begin):
                    found.append(ta.mixed(ta.window_hashes(hashes, length)[begin] + np.uint64(length)) & LOW)
                    docs.append(which if length < size else np.repeat(np.arange(len(n_words)), n_words)[begin])
            if found:
                values = np.sort(np.concatenate(docs).astype(np.uint64) << BITS | np.concatenate(found))
                values = values[np.append(True, np.diff(values) != 0)]
            else:
                values = np.zeros(0, np.uint64)
            yield ta.doc_ids(part.column("doc_id")), values


def _prints(n_docs: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and fingerprint of each document's set."""
    doc = (values >> BITS).astype(np.int64)
    size = np.bincount(doc, minlength=n_docs)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.mixed((values & LOW) + np.uint64(77)), dtype=np.uint64)])
    end = np.cumsum(size)
    return size, ta.mixed(sums[end] - sums[end - size] + size.astype(np.uint64)).view(np.int64)


def bit_sketches(n_docs: int, values: np.ndarray) -> np.ndarray:
    """For each document the parities of its shingles' bits."""
    bits = WORDS * 64
    flips = np.zeros(n_docs * bits, np.uint8)
    np.add.at(flips, (values >> BITS).astype(np.int64) * bits + (ta.mixed((values & LOW) + np.uint64(3)) % np.uint64(bits)).astype(np.int64), 1)
    return np.packbits(flips & 1).view(np.int64).reshape(n_docs, WORDS)


SUMMARY = "doc_id long, n long, set long, sketch array<long>"


def _summary(size: int):
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in shingle_sets(batches, size):
            n, fingerprint = _prints(len(ids), values)
            sketch = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * WORDS, pa.int32()), pa.array(bit_sketches(len(ids), values).ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n), pa.array(fingerprint, mask=n == 0), sketch], ["doc_id", "n", "set", "sketch"])

    return summarise


def sketch_keys(size: np.ndarray, values: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Keys under which similar sets meet: (key, document number, band, how many keys more than needed).

    A document takes part in the sketches of its own band and of the one below.
    If so many of its blocks are empty that none need be shared, it also shows
    the first of its shingles in hash order, of which similar sets share one.
    """
    bands = size_bands(percent)
    doc, hashes = (values >> BITS).astype(np.int64), values & LOW
    own = np.searchsorted(bands.first, size, "right") - 1
    spread = ta.mixed(hashes * np.uint64(2) + np.uint64(1))
    out, poor = [], np.zeros(len(size), bool)
    for band in (own, own - 1):
        used = (band >= 0) & (size > 0)
        used[used] = bands.differ[band[used]] > 0
        blocks = np.where(used, bands.blocks[np.maximum(band, 0)], 0)
        base = np.cumsum(blocks) - blocks
        inside = used[doc]
        if not inside.any():
            continue
        d = doc[inside]
        place = (base[d] + (spread[inside] % blocks[d].astype(np.uint64)).astype(np.int64)).astype(np.uint64)
        cells = np.sort(place << BLOCK_BITS | ta.mixed(spread[inside]) & BLOCK_LOW)
        place = (cells >> BLOCK_BITS).astype(np.int64)
        begin = np.flatnonzero(np.append(True, np.diff(place) != 0))
        parity = np.bitwise_xor.reduceat(cells & BLOCK_LOW, begin)
        owner = np.repeat(np.arange(len(size)), blocks)[place[begin]]
        more = np.bincount(owner, minlength=len(size)) - np.where(used, bands.differ[np.maximum(band, 0)], 0)
        poor |= used & (more <= 0)
        number = (band[owner].astype(np.uint64) << np.uint64(32)) + (place[begin] - base[owner]).astype(np.uint64)
        out.append((ta.paired(number, parity), owner, band[owner], np.maximum(more, 0)[owner]))
    if poor.any():
        rank = np.arange(len(doc)) - (np.cumsum(size) - size)[doc]
        first = np.flatnonzero(poor[doc] & (rank <= size[doc] - -(-size[doc] * percent // 100)))
        out.append((ta.mixed(hashes[first] + np.uint64(5)), doc[first], np.full(len(first), -1), np.zeros(len(first), np.int64)))
    if not out:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    return tuple(map(np.concatenate, zip(*out)))


def _deal(size: int, percent: int, buckets: int):
    """Send each distinct set's keys to their buckets."""

    def send(gathered: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        bucket, *columns = map(np.concatenate, zip(*gathered))
        gathered.clear()
        if rows := [(k, *parts) for k, parts in _by_bucket(bucket, columns)]:
            kinds = [pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["bucket", "keys", "sets", "bands", "more"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, ...]] = []
        for ids, values in shingle_sets(batches, size):
            n, fingerprint = _prints(len(ids), values)
            # Of equal sets in a slice one is enough.
            one = np.zeros(len(n), bool)
            one[np.unique(fingerprint, return_index=True)[1]] = True
            keep = one[(values >> BITS).astype(np.int64)]
            keys, doc, band, more = sketch_keys(np.where(one, n, 0), values[keep], percent)
            bucket, key = (keys % np.uint64(buckets)).astype(np.int32), (keys // np.uint64(buckets)).astype(np.uint32)
            gathered.append((bucket, key, fingerprint[doc], band.astype(np.int8), np.minimum(more, 255).astype(np.uint8)))
            if sum(len(g[0]) for g in gathered) >= GATHERED:
                yield from send(gathered)
        if gathered:
            yield from send(gathered)

    return deal


def _by_bucket(buckets: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[bytes]]]:
    order = np.argsort(buckets, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        if len(part):
            yield int(buckets[part[0]]), [pack(c[part]) for c in columns]


#: Either a pair of sets to compare (``set`` and ``other``), which have ``shared`` keys of a band in common and would need
#: ``more`` to be similar, or one of many sets that share ``key``.
MET = "key long, set long, other long, band int, more int, shared int"


def _meet(key: tuple, table: pa.Table) -> pa.Table:
    """Pair the sets that share a key, or list them if they are many."""
    keys, sets, band, more = (np.concatenate([unpack(x, kind) for x in table.column(c).to_pylist()]) for c, kind in (("keys", np.uint32), ("sets", np.int64), ("bands", np.int8), ("more", np.uint8)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    some = order[np.append(False, same) | np.append(same, False)]
    some = some[np.lexsort((sets[some], keys[some]))]
    k, s = keys[some].astype(np.int64), sets[some]
    some = some[np.append(True, (np.diff(k) != 0) | (np.diff(s) != 0))[: len(some)]]
    k, s, band, more = keys[some].astype(np.int64), sets[some], band[some].astype(np.int32), more[some].astype(np.int32)
    n = np.unique(k, return_inverse=True, return_counts=True)
    n = n[2][n[1]] if len(k) else k
    pairs = [np.zeros((0, 4), np.int64)]
    few = np.flatnonzero(n <= FEW)
    for step in range(1, FEW):
        a, b = few[:-step], few[step:]
        together = k[a] == k[b]
        a, b = a[together], b[together]
        pairs.append(np.stack([s[a], s[b], band[a], np.maximum(more[a], more[b])], 1))
    pairs, shared = np.unique(np.concatenate(pairs), axis=0, return_counts=True)
    many = n > FEW
    return pa.table(
        [
            pa.chunked_array([pa.nulls(len(pairs), pa.int64()), pa.array(k[many] + (key[0].as_py() << 32))]),
            pa.chunked_array([pa.array(pairs[:, 0]), pa.array(s[many])]),
            pa.chunked_array([pa.array(pairs[:, 1]), pa.nulls(int(many.sum()), pa.int64())]),
            pa.chunked_array([pa.array(pairs[:, 2].astype(np.int32)), pa.array(band[many])]),
            pa.chunked_array([pa.array(pairs[:, 3].astype(np.int32)), pa.array(more[many])]),
            pa.chunked_array([pa.array(shared.astype(np.int32)), pa.nulls(int(many.sum()), pa.int32())]),
        ],
        ["key", "set", "other", "band", "more", "shared"],
    )


def _elements(size: int):
    def elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in shingle_sets(batches, size):
            n, fingerprint = _prints(len(ids), values)
            packed = [pack_sorted(part) for part in np.split(values & LOW, np.cumsum(n)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(fingerprint), pa.array(packed, pa.binary())], ["set", "elements"])

    return elements


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""
    for batch in batches:
        for fingerprint, group, packed in zip(*(batch.column(c) for c in ("set", "group", "elements"))):
            keys = unpack_sorted(packed.as_py()).astype(np.int64)
            both = [pa.array(np.full(len(keys), x.as_py())) for x in (fingerprint, group)]
            yield pa.RecordBatch.from_arrays([*both, pa.array(keys)], ["set", "group", "key"])


def _similar(percent: int):
    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_elements"), batch.column("b_elements")):
                a, b = unpack_sorted(a.as_py()), unpack_sorted(b.as_py())
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return similar


def _close(pairs: DataFrame, summaries: DataFrame, percent: int) -> DataFrame:
    """The pairs that their sizes and bit sketches leave open."""
    side = lambda c: summaries.select(F.col("set").alias(c), F.col("n").alias(f"{c}_n"), F.col("sketch").alias(f"{c}_sketch"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    distance = functools.reduce(Column.__add__, (F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(WORDS)))
    sizes = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    return both.where(sizes & ((100 + percent) * distance <= (100 - percent) * (F.col("a_n") + F.col("b_n")))).select(pairs.columns)


def _only(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``; unless there are very many keys, the rows stay where they are."""
    return rows.join(F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted, key, "left_semi")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, by full comparison."""
    sets = _only(sets, stored(_ends(pairs), "ends"), "set")
    side = lambda c: sets.select(F.col("set").alias(c), F.col("elements").alias(f"{c}_elements"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_similar(percent), "a long, b long")


def _sharing_enough(pairs: DataFrame, common: DataFrame) -> DataFrame:
    """Distinct pairs with as many equal keys in a band as similar sets have at least, if all their common keys are equal too."""
    side = lambda c: common.select(F.col("set").alias(c), "band", F.col("common").alias(f"{c}_common"))
    both = pairs.join(side("b"), ["b", "band"], "left").join(side("a"), ["a", "band"], "left")
    at_most = F.col("shared") + F.least(*(F.coalesce(f"{c}_common", F.lit(0)) for c in "ab"))
    return both.where(at_most >= F.col("more")).select("a", "b").distinct()


def _needing(members: DataFrame, common: DataFrame) -> DataFrame:
    """Sets with too few keys of their own to do without the common ones."""
    needing = members.join(common, ["set", "band"]).where((F.col("more") <= F.col("common")) | (F.col("band") < 0))
    return needing.select("set").distinct()


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the group of each ``set``; a set without one is a group of its own."""
    return rows.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))


def _by_rare_shingles(needing: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Members of shared shingles, each set under its rarest ones only.

    With shingles in one order, two similar sets share one among their first
    few.  Those that a single group holds come first, then the others from rare
    to frequent.  A passage that many texts quote is frequent, so texts that
    have little else in common do not meet.  ``central`` is high for sets made
    of frequent shingles: of near copies, those with the fewest edits.
    ``place`` counts the set's shingles before the shared one.
    """
    rows = _with_group(needing.join(sets, "set").dropDuplicates(["set"]), groups).select("set", "group", "elements")
    shingles = rows.mapInArrow(_listed, "set long, group long, key long")
    counts = shingles.groupBy("key").agg(F.count("*").alias("n"), (F.min("group") < F.max("group")).alias("shared"))
    ordered = shingles.join(counts, "key").groupBy("set").agg(F.sort_array(F.collect_list(F.struct("shared", "n", "key"))).alias("all"), F.avg("n").alias("central"))
    first = F.size("all") - F.ceil(F.size("all") * percent / 100).cast("int") + 1
    size = F.size("all").alias("size")
    members = ordered.select("set", "central", size, F.posexplode(F.slice("all", F.lit(1), first)).alias("place", "shingle"))
    return members.where("shingle.shared").select("set", "central", "size", "place", "shingle.key")


def _led(members: DataFrame) -> DataFrame:
    """Each leader with the members that are not in its group yet."""
    return members.where(F.col("group") != F.col("leader_group")).select(F.col("leader").alias("a"), F.col("set").alias("b"))


def _enough_left(percent: int, size: str, place: str, other_size: str) -> Column:
    """Whether a set can be similar to one of the other size if the shingle at ``place`` is the first that they share.

    Similar sets share at least ``percent / (100 + percent)`` of their sizes' sum.
    """
    return (100 + percent) * (F.col(size) - F.col(place)) >= percent * (F.col(size) + F.col(other_size))


def _unsettled(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Members of keys that hold several groups, without those that share too little after the key to be similar to any other there.

    The most central member leads, as the likeliest to be linked with the others.
    """
    rest = _with_group(members, groups)
    keys = rest.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("central", "set", "group")).alias("top"), F.count("*").alias("n"), F.min("size").alias("least"))
    open_keys = keys.where("low <> high").select("key", "n", "least", F.col("top.set").alias("leader"), F.col("top.group").alias("leader_group"))
    return rest.join(open_keys, "key").where(_enough_left(percent, "size", "place", "least")).drop("least")


def _groups(links: DataFrame) -> DataFrame:
    nodes = links.select(F.col("a").alias("node")).union(links.select("b"))
    return stored(connected_components(nodes, links).select(F.col("node").alias("set"), F.col("component").alias("group")), "groups")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` once ``links`` have joined some of them; a set without a group counts as a group of its own."""
    side = lambda c: groups.select(F.col("set").alias(c), F.col("group").alias(f"{c}_group"))
    ends = links.join(side("a"), "a", "left").join(side("b"), "b", "left").select(*(F.coalesce(f"{c}_group", c).alias(c) for c in "ab"))
    joins = stored(ends.where("a <> b").distinct(), "joins")
    if joins.isEmpty():
        return groups
    nodes = joins.select(F.col("a").alias("node")).union(joins.select("b")).distinct()
    merged = connected_components(nodes, joins).select(F.col("node").alias("group"), "component")
    # A group is named after one of its sets, so only new sets add rows here.
    sets = groups.union(nodes.select("node", "node")).distinct()
    return stored(sets.join(merged, "group", "left").select("set", F.coalesce("component", "group").alias("group")), "groups")


def similar_sets(links: DataFrame, needing: DataFrame, summaries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The group of each set that is linked with another one: ``set, group``.

    ``links`` holds all links but those between two sets of ``needing``.  Each
    turn takes the sets that are still open apart anew: the more of them are
    grouped, the more of their shingles tell the groups apart.
    """
    groups = _groups(links)
    for turn in range(TURNS):
        members = stored(_unsettled(_by_rare_shingles(needing, sets, groups, percent), groups, percent), "members")
        if members.isEmpty():
            break
        few = members if turn == TURNS - 1 else members.where(F.col("n") <= FEW)
        side = lambda c: few.select("key", F.col("set").alias(c), *(F.col(x).alias(f"{c}_{x}") for x in ("group", "place", "size")))
        possible = _enough_left(percent, "a_size", "a_place", "b_size") & _enough_left(percent, "b_size", "b_place", "a_size")
        pairs = side("a").join(side("b"), "key").where((F.col("a_group") < F.col("b_group")) & possible).select("a", "b")
        members = members.where(F.col("n") > FEW)
        needing = members.select("set").distinct()
        pairs = stored(_close(pairs.union(_led(members)).distinct(), summaries, percent), "pairs")
        groups = _merged(groups, _linked(pairs, sets, percent))
    return groups


def _key(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of shingles of every document, and the smallest id of the documents it is linked with.

    Two documents link if their sets of ``size``-word shingles, lower-cased,
    share at least ``percent`` hundredths of their union.  One row per input
    row.  A document without words has no shingles and stands alone.  A null
    id counts as the smallest id.
    """
    rows = docs.select(_key(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = stored(rows.mapInArrow(_summary(size), SUMMARY), "summaries")
    first = found.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first"))
    summaries = found.where("set IS NOT NULL").dropDuplicates(["set"]).select("set", "n", "sketch")

    dealt = rows.mapInArrow(_deal(size, percent, 2 * bucket_count(docs)), "bucket int, keys binary, sets binary, bands binary, more binary")
    met = stored(dealt.groupBy("bucket").applyInArrow(_meet, MET), "met")
    members = met.where("other IS NULL")
    common = stored(members.groupBy("set", "band").agg(F.count("*").alias("common")), "common")
    needing = stored(_needing(members, common), "needing")
    pairs = met.where("other IS NOT NULL").groupBy(F.col("set").alias("a"), F.col("other").alias("b"), "band").agg(F.sum("shared").alias("shared"), F.min("more").alias("more"))
    pairs = stored(_sharing_enough(_close(pairs, summaries, percent), common), "pairs")

    # One document of each set that may have to be compared.
    compared = _ends(pairs).union(needing).distinct()
    wanted = stored(first.join(compared, "set").select(F.col("first").alias("doc_id")).distinct(), "wanted")
    sets = stored(_only(rows, wanted, "doc_id").mapInArrow(_elements(size), "set long, elements binary"), "elements")

    groups = similar_sets(stored(_linked(pairs, sets, percent), "links"), needing, summaries, sets, percent)
    smallest = first.join(groups, "set").groupBy("group").agg(F.min("first").alias("component"))
    component = first.join(groups, "set", "left").join(smallest, "group", "left").select("set", F.coalesce("component", "first").alias("component"))
    no_id = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    joined = found.join(component, "set", "left").withColumn("component", F.coalesce("component", "doc_id"))
    return joined.select(no_id("doc_id").alias("doc_id"), F.col("n").alias("n_shingles"), no_id("component").alias("component_id"))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id is the smallest of their group; rows that share an id stay together."""
    found, own = similar_documents(docs, size, percent, id_col, text_col), unused_name(docs, "_key")
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(_key("doc_id").alias(own)).distinct()
    return docs.withColumn(own, _key(id_col)).join(first, own, "left_semi").drop(own)
