"""Remove passages that already occur earlier, exactly, across all documents.

A window is a fixed number of consecutive words.  Each window has a minimiser,
the smallest hash among its short word groups.  Neighbouring windows mostly
share it, so they travel to its bucket together as one packed string, a few
words longer than a single window.  Equal windows have equal minimisers and
meet in the same bucket, where sorting finds every window that also starts
earlier.  Windows that repeat within one task's texts are settled there and do
not travel, so a passage that many documents share reaches its bucket once per
task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.llm import text_arrays as ta
from gridtrail.llm.packed import pack, unpack
from gridtrail.llm.storage import bucket_count, unused_name

#: Words in the groups whose smallest hash is a window's minimiser.
GROUP = 3
#: Bytes of text settled at once in a task.
SLICE = 4 << 20

TRAVELLING = "bucket int, docs binary, starts binary, sizes binary, words binary"
REMOVED = "doc_id long, first int, last int"


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each run of ``size`` values."""
    run, length = values, 1
    while 2 * length <= size:
        run = np.minimum(run[:-length], run[length:])
        length *= 2
    return np.minimum(run[: len(values) - size + 1], run[size - length :]) if size > length else run


def _spans(docs: np.ndarray, starts: np.ndarray, size: int) -> pa.Table:
    """Word ranges covered by windows; the windows are in order of document and start."""
    cuts = np.flatnonzero((np.diff(docs) != 0) | (np.diff(starts) > 1)) + 1 if len(docs) else np.zeros(0, np.int64)
    first, last = np.concatenate([[0], cuts]).astype(np.int64), np.concatenate([cuts, [len(docs)]]).astype(np.int64) - 1
    if not len(docs):
        first = last = np.zeros(0, np.int64)
    return pa.table([pa.array(docs[first], pa.int64()), pa.array(starts[first], pa.int32()), pa.array(starts[last] + size, pa.int32())], ["doc_id", "first", "last"])


def _later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Windows with an equal one that starts earlier."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    grouped = np.zeros(len(hashes), bool)
    grouped[1:] |= same
    grouped[:-1] |= same
    some = order[grouped]
    some = some[np.lexsort((starts[some], docs[some], hashes[some]))]
    new = np.ones(len(some), bool)
    new[1:] = hashes[some[1:]] != hashes[some[:-1]]
    first = some[np.maximum.accumulate(np.where(new, np.arange(len(some)), 0))] if len(some) else some
    out = np.zeros(len(hashes), bool)
    out[some[(docs[some] != docs[first]) | (starts[some] != starts[first])]] = True
    return out


def _travel(size: int, buckets: int):
    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", SLICE):
            data, offsets = ta.text_bytes(batch.column("text"))
            starts, ends, words = ta.word_spans(data, offsets)
            at = ta.window_starts(words, size)
            if not len(at):
                continue
            hashes = ta.word_hashes(data, starts, ends)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words))[at]
            docs, position = ta.doc_ids(batch.column("doc_id"))[row], at - words[row]
            later = _later(ta.window_hashes(hashes, size)[at], docs, position)
            group = min(GROUP, size)
            smallest = _smallest(ta.mixed(ta.window_hashes(hashes, group)), size - group + 1)[at]
            bucket = (smallest % np.uint64(buckets)).astype(np.int64)
            # Of windows settled here only the ranges travel.
            order = np.flatnonzero(later)
            order = order[np.lexsort((position[order], docs[order]))]
            done = _spans(docs[order], position[order], size)
            yield from _rows(((ta.mixed(done.column("doc_id").to_numpy().astype(np.uint64)) % np.uint64(buckets)).astype(np.int64), done), None)
            go = np.flatnonzero(~later)
            if not len(go):
                continue
            cuts = np.flatnonzero((np.diff(at[go]) > 1) | (np.diff(bucket[go]) != 0) | (np.diff(row[go]) != 0)) + 1
            first, last = go[np.concatenate([[0], cuts])], go[np.concatenate([cuts, [len(go)]]) - 1]
            text = data.tobytes()
            strings = [text[a:b] for a, b in zip(starts[at[first]].tolist(), ends[at[last] + size - 1].tolist())]
            run = pa.table([pa.array(docs[first]), pa.array(position[first], pa.int32()), pa.array(at[last] - at[first] + size, pa.int32())], ["doc_id", "first", "last"])
            yield from _rows((bucket[first], run), strings)

    return settle


def _rows(dealt: tuple[np.ndarray, pa.Table], strings: list[bytes] | None) -> Iterator[pa.RecordBatch]:
    """One row for each bucket with its packed runs; without strings they are ranges to remove."""
    buckets, table = dealt
    if not len(buckets):
        return
    order = np.argsort(buckets, kind="stable")
    cuts = np.flatnonzero(np.diff(buckets[order])) + 1
    docs, starts, sizes = (table.column(c).to_numpy() for c in ("doc_id", "first", "last"))
    rows = []
    for part in np.split(order, cuts):
        words = zstandard.compress(b"\n".join([strings[i] for i in part.tolist()]), 1) if strings is not None else None
        rows.append((int(buckets[part[0]]), pack(docs[part]), pack(starts[part]), pack(sizes[part]), words))
    kinds = [pa.int32(), *[pa.binary()] * 4]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["bucket", "docs", "starts", "sizes", "words"])


def _meet(size: int):
    def count(table: pa.Table) -> pa.Table:
        out, hashes, docs, positions = [], [], [], []
        for _, d, s, n, words in zip(*(c.to_pylist() for c in table.columns)):
            d, s, n = unpack(d, np.int64), unpack(s, np.int32), unpack(n, np.int32)
            if words is None:
                out.append(pa.table([pa.array(d), pa.array(s), pa.array(n)], ["doc_id", "first", "last"]))
                continue
            data = np.frombuffer(zstandard.decompress(words), np.uint8)
            starts, ends, _ = ta.word_spans(data, np.array([0, len(data)]))
            offsets = np.concatenate([[0], np.cumsum(n)])
            at = ta.window_starts(offsets, size)
            run = np.repeat(np.arange(len(n)), n)[at]
            hashes.append(ta.window_hashes(ta.word_hashes(data, starts, ends), size)[at])
            docs.append(d[run])
            positions.append((s[run] + at - offsets[run]).astype(np.int32))
        if hashes:
            h, d, p = map(np.concatenate, (hashes, docs, positions))
            later = np.flatnonzero(_later(h, d, p))
            later = later[np.lexsort((p[later], d[later]))]
            out.append(_spans(d[later], p[later], size))
        return pa.concat_tables(out)

    return count


def repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word ranges (``first`` to before ``last``) whose windows also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Ranges may overlap.  A null id counts as the smallest id; rows that share
    an id count as the same document, and a window is not earlier than itself.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    packed = rows.mapInArrow(_travel(window, 2 * bucket_count(docs)), TRAVELLING)
    return packed.groupBy("bucket").applyInArrow(_meet(window), REMOVED)


def _cut(text: str | None, removed: list[dict] | None) -> tuple[int, int, bytes]:
    """Words, removed words, and the kept words joined by one space."""
    words = (text or "").encode().split()
    if not removed:
        return len(words), 0, b" ".join(words)
    kept, at = [], 0
    for first, last in sorted((r["first"], r["last"]) for r in removed):
        kept += words[at:first]
        at = max(at, last)
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def _with_removed(docs: DataFrame, window: int, id_col: str, text_col: str, name: str) -> DataFrame:
    """``docs`` with the ranges to remove in the column ``name``."""
    removed, own = repeated_passages(docs, window, id_col, text_col), unused_name(docs, "_key")
    removed = removed.groupBy(F.col("doc_id").alias(own)).agg(F.collect_list(F.struct("first", "last")).alias(name))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(int(np.iinfo(np.int64).min)))
    return docs.withColumn(own, key).join(removed, own, "left").drop(own)


def deduplicated_digests(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many words each document has and loses, and the SHA-256 digest of the words it keeps.

    One row per input row.  A null or empty text has no words.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", SLICE):
            rows = [_cut(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("_removed").to_pylist())]
            columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([hashlib.sha256(r[2]).hexdigest() for r in rows])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _with_removed(rows, window, "doc_id", "text", "_removed").mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated words cut out of their texts.

    Every row stays, with all its columns.  A text that loses nothing stays as
    it is; in others the kept words are joined by one space.
    """
    removed = unused_name(docs, "_removed")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col, SLICE):
            texts = batch.column(text_col).to_pylist()
            new = [_cut(t, r)[2].decode() if r else t for t, r in zip(texts, batch.column(removed).to_pylist())]
            columns = [pa.array(new, c.type) if n == text_col else c for n, c in zip(batch.schema.names, batch.columns) if n != removed]
            yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != removed])

    return _with_removed(docs, window, id_col, text_col, removed).mapInArrow(cut, docs.schema)
