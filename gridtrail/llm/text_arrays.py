"""Whole texts as numpy arrays: words, word hashes and word windows of many documents at once.

Words are maximal runs of bytes other than ASCII white space.  In UTF-8 those
bytes never occur inside a longer character, so splitting bytes splits words
exactly.  All functions work on one Arrow batch of texts; a null text counts
as empty.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one go; longer words are hashed one by one.
BLOCK = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or a single longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = done = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at, done = to, int(ends[to - 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, and the ``n + 1`` offsets of the texts in it."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the ``n + 1`` offsets of the documents' words."""
    inside = ~SPACE[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ordered pairs of hashes."""
    x = a * np.uint64(0xD6E8FEB86659FD93) + (b ^ _STEP)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of an odd number and of its inverse modulo 2**64."""
    base = 0xC2B2AE3D27D4EB4F
    powers = []
    for x in (base, pow(base, -1, 1 << 64)):
        steps = np.full(BLOCK + 1, x, np.uint64)
        steps[0] = 1
        powers.append(np.cumprod(steps, dtype=np.uint64))
    return mixed(np.arange(1, 257, dtype=np.uint64) * _STEP), *powers


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from running sums over blocks of text."""
    values, up, down = _powers()
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = int(np.searchsorted(ends, first + BLOCK, "right"))
        if to == at:
            digest = hashlib.blake2b(data[first : ends[at]].tobytes(), digest_size=8).digest()
            out[at] = np.frombuffer(digest, np.uint64)[0]
            at += 1
            continue
        part = data[first : ends[to - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mixed((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64) * _STEP)
        at = to
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes, built from runs of doubling length."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    run, length, done, taken = words, 1, None, 0
    while True:
        if size & length:
            done = run[:n] if done is None else paired(done[:n], run[taken : taken + n])
            taken += length
        if taken == size:
            return done
        run = paired(run[:-length], run[length:])
        length *= 2


def window_starts(word_offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words lies within one document."""
    total = int(word_offsets[-1])
    ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
    return np.flatnonzero(np.arange(total) + size <= ends)


def doc_ids(column: pa.Array) -> np.ndarray:
    """Integer ids; a null id counts as the smallest integer."""
    return pc.fill_null(column.cast(pa.int64()), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
