"""Reject texts that repeat themselves or cannot be compressed like prose.

Zstandard ratios (compressed bytes over bytes) are taken of the whole text and
of fixed chunks.  Prose of a given length lies in a narrow band: repetitive
text falls below it, random strings above it.  Short texts compress worse, so
each length has limits of its own.  Random digits and hexadecimal strings use
few characters and so shrink like prose, but only as far as the frequencies of
single bytes allow.  Prose also repeats words and endings, and shrinks further.  Plain counts of symbols, repeated lines and
repeated word windows come first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.llm import text_arrays as ta

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class QualityLimits:
    """When a text is rejected.

    ``bands`` holds (least bytes, lowest ratio, highest ratio), by rising
    length.  A text is rejected if its ratio leaves the band of its length, or
    if more than ``odd_chunks`` of its chunks leave the chunk band or look random.  Under
    128 bytes plain sentences compress as little as random strings do, so only
    the lowest ratio counts there.

    ``beyond_bytes`` holds (least bytes, highest value), by rising length, for
    the ratio relative to what byte frequencies alone allow.  Shorter texts
    are too short to repeat much and are not judged by it.  Above 1, nothing
    but single bytes was compressed.
    """

    min_words: int = 10
    max_repeated_share: float = 0.2
    window: int = 5
    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.9, math.inf),
        (64, 0.8, math.inf),
        (96, 0.77, math.inf),
        (120, 0.74, math.inf),
        (128, 0.3, 1.0),
        (512, 0.25, 0.85),
        (2048, 0.2, 0.75),
    )
    beyond_bytes: tuple[tuple[int, float], ...] = ((0, math.inf), (2048, 1.05), (4096, 1.0))
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (0.2, 0.75)
    odd_chunks: float = 0.25
    level: int = 3


def _per_doc(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set within each document's bytes."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _repeats(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of a document: whether an equal one came before it there, and whether it has any equal."""
    keys = ta.paired(hashes, docs.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


def base_counts(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words of each text."""
    data, offsets = ta.text_bytes(texts)
    n = len(texts)
    starts, ends, words = ta.word_spans(data, offsets)
    n_words = np.diff(words)

    cuts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    line_from, line_to = cuts[:-1], cuts[1:]
    line_to = line_to - (data[line_to - 1] == 10) if len(line_to) else line_to
    with_word = np.searchsorted(starts, line_to) > np.searchsorted(starts, line_from)
    line_from, line_to = line_from[with_word], line_to[with_word]
    line_docs = np.searchsorted(offsets, line_from, "right") - 1
    dup_lines = np.bincount(line_docs[_repeats(line_docs, ta.word_hashes(data, line_from, line_to))[0]], minlength=n)

    at = ta.window_starts(words, window)
    docs = np.repeat(np.arange(n), n_words)
    _, shared = _repeats(docs[at], ta.window_hashes(ta.word_hashes(data, starts, ends), window)[at])
    change = np.zeros(len(starts) + 1, np.int32)
    np.add.at(change, at[shared], 1)
    np.add.at(change, at[shared] + window, -1)
    covered = np.cumsum(change)[:-1] > 0
    return {
        "n_words": n_words,
        "word_chars": _per_doc(~ta.SPACE[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": _per_doc(SYMBOLS[data], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": np.bincount(docs[covered], minlength=n),
    }


def byte_entropy(text: bytes) -> float:
    """The ratio that coding each byte by its frequency alone would reach."""
    counts = np.bincount(np.frombuffer(text, np.uint8))
    share = counts[counts > 0] / len(text)
    return float(-(share * np.log2(share)).sum() / 8)


def looks_random(text: bytes, ratio: float, limits: QualityLimits) -> bool:
    """Whether the text shrank no further than its byte frequencies alone allow."""
    highest = [high for least, high in limits.beyond_bytes if least <= len(text)][-1]
    return highest < math.inf and ratio > highest * byte_entropy(text)


def compression_ratios(text: bytes, limits: QualityLimits, compressor: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """The ratio of the whole text, the share of its chunks that are not like prose, and whether all of it looks random.

    The last chunk ends where the text ends and may overlap the one before.
    """
    if not text:
        return 1.0, 0.0, False
    size, (low, high) = limits.chunk_bytes, limits.chunk_band
    starts = [*range(0, len(text) - size + 1, size), *([len(text) - size] if len(text) > size and len(text) % size else [])]
    odd = 0
    for chunk in (text[i : i + size] for i in starts):
        ratio = len(compressor.compress(chunk)) / size
        odd += not low <= ratio <= high or looks_random(chunk, ratio, limits)
    whole = len(compressor.compress(text)) / len(text)
    return whole, odd / max(1, len(starts)), looks_random(text, whole, limits)


def judged(texts: pa.Array, limits: QualityLimits) -> dict[str, np.ndarray]:
    """Counts, ratios and verdict of each text."""
    out = base_counts(texts, limits.window)
    compressor = zstandard.ZstdCompressor(level=limits.level)
    raw = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
    ratios = np.array([compression_ratios(t, limits, compressor) for t in raw], float).reshape(-1, 3)
    least, low, high = np.array(limits.bands).T
    band = np.searchsorted(least, [len(t) for t in raw], "right") - 1
    failed = (out["n_words"] < limits.min_words) | (out["n_repeat_words"] > limits.max_repeated_share * out["n_words"])
    in_band = (ratios[:, 0] >= low[band]) & (ratios[:, 0] <= high[band]) & (ratios[:, 1] <= limits.odd_chunks) & (ratios[:, 2] == 0)
    return out | {"base_failed": failed, "kept": ~failed & in_band, "ratio": ratios[:, 0], "odd_chunks": ratios[:, 1]}


def quality_report(docs: DataFrame, limits: QualityLimits = QualityLimits(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, compression ratios and the verdict of every whole text.

    One row per input row.  A null or empty text has no words and fails.
    Other columns are not read.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", 2 << 20):
            found = judged(batch.column("text"), limits)
            columns = [pa.array(found[c].astype(np.int64)) for c in counts] + [pa.array(found[c]) for c in ("base_failed", "kept", "ratio", "odd_chunks")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *counts, "base_failed", "kept", "ratio", "odd_chunks"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(report, "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", base_failed boolean, kept boolean, ratio double, odd_chunks double")


def keep_good_texts(docs: DataFrame, limits: QualityLimits = QualityLimits(), text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes the rules."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col, 2 << 20):
            yield batch.filter(pa.array(judged(batch.column(text_col), limits)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
