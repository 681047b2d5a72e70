"""Turn documents into fill-in-the-middle training texts, cut at line ends.

Each text is cut at two of its lines into prefix, middle and suffix, and the
parts are put in an order that lets a model learn to write the middle last.
Which lines, and which order, follow from a hash of the document's id.

To find the lines, a rolling hash divides a text into chunks at places that
depend on the content alone, so passages that documents share give the same
chunks.  A chunk's summary, its code points and where its lines end, is kept
for reuse and found again by the chunk's content, not by its hash.  Adding up
the summaries' line counts leads to the chunk that holds a cut.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrail.llm.text_arrays import mixed, slices, text_bytes

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes that decide where a chunk ends, and the mean and greatest chunk length in bytes.
WINDOW, MEAN_CHUNK, LONGEST_CHUNK = 16, 1024, 1 << 16
#: Bytes of chunks whose summaries a worker keeps, and the longest chunk kept.
KEPT_BYTES, KEPT_CHUNK = 32 << 20, 8192

NEWLINE = 10


@functools.cache
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts end, in rising order; every text's end is one of them.

    A chunk ends where the rolling hash of the ``WINDOW`` bytes before it has
    its low bits all zero, or else after ``LONGEST_CHUNK`` bytes.
    """
    rolled, length = _byte_values()[data], 1
    while length < min(WINDOW, len(rolled)):
        # The hash of 2n bytes from those of n: the earlier half is shifted by an odd factor's power.
        rolled = rolled[:-length] * np.uint32(pow(0x9E3779B1, length, 1 << 32)) + rolled[length:]
        length *= 2
    found = np.flatnonzero((rolled >> np.uint32(7)) % np.uint32(MEAN_CHUNK) == 0) + length
    ends = np.union1d(found, offsets[1:][np.diff(offsets) > 0])
    gaps = np.diff(ends, prepend=0)
    for at in np.flatnonzero(gaps > LONGEST_CHUNK):
        ends = np.append(ends, np.arange(ends[at] - gaps[at] + LONGEST_CHUNK, ends[at], LONGEST_CHUNK))
    return np.sort(ends)


class ChunkSummaries:
    """Code points of each chunk, and the byte and code point at which each of its lines ends."""

    def __init__(self):
        self.kept: dict[bytes, tuple[int, list[int], list[int]]] = {}
        self.size = 0

    def __call__(self, chunk: bytes) -> tuple[int, list[int], list[int]]:
        # A dictionary compares the whole content when hashes agree.
        found = self.kept.get(chunk)
        if found is None:
            data = np.frombuffer(chunk, np.uint8)
            code_points = np.cumsum((data & 0xC0) != 0x80)
            lines = np.flatnonzero(data == NEWLINE)
            found = int(code_points[-1]), (lines + 1).tolist(), code_points[lines].tolist()
            if len(chunk) <= KEPT_CHUNK:
                if self.size > KEPT_BYTES:
                    self.kept.clear()
                    self.size = 0
                self.kept[chunk] = found
                self.size += len(chunk)
        return found


@functools.cache
def chunk_summaries() -> ChunkSummaries:
    return ChunkSummaries()


class Lines:
    """The lines of one text, from its chunks' summaries."""

    def __init__(self, chunks: list[bytes], summarise: ChunkSummaries):
        self.parts = [summarise(c) for c in chunks]
        self.bytes = [0, *itertools.accumulate(map(len, chunks))]
        self.chars = [0, *itertools.accumulate(p[0] for p in self.parts)]
        self.before = [0, *itertools.accumulate(len(p[1]) for p in self.parts)]
        last_open = bool(chunks) and chunks[-1][-1] != NEWLINE
        self.n = self.before[-1] + last_open

    def end(self, lines: int) -> tuple[int, int]:
        """The byte and the code point after so many lines."""
        if lines == 0:
            return 0, 0
        if lines > self.before[-1]:
            return self.bytes[-1], self.chars[-1]
        # The first chunk by whose end that many lines have ended.
        at = bisect_right(self.before, lines - 1) - 1
        _, line_bytes, line_chars = self.parts[at]
        k = lines - self.before[at] - 1
        return self.bytes[at] + line_bytes[k], self.chars[at] + line_chars[k]


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 from a document's id; a null id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange ``percent`` hundredths of the texts: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts lines, each with its line break.  ``suffix_first`` hundredths
    of the rearranged texts get form ``spm`` (suffix, prefix, middle), the rest
    ``psm`` (prefix, suffix, middle), each part behind its mark.  The others
    are ``plain``: left as they are, with null lengths.  So are null texts,
    which count as empty, empty ones and those that hold a mark themselves.

    One row per input row.  Rows that share an id are cut by the same draws.
    Texts of any length are handled whole.  Other columns are not read.
    """
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)

    def rearranged(doc_id: int | None, text: bytes, chunks: list[bytes], summarise: ChunkSummaries) -> tuple:
        lines = Lines(chunks, summarise)
        first, second, which, order = _draws(seed, doc_id)
        if not text or which % 100 >= percent or any(m.encode() in text for m in marks):
            return lines.n, "plain", None, None, text
        cuts = sorted((first % (lines.n + 1), second % (lines.n + 1)))
        (a, a_chars), (b, b_chars) = map(lines.end, cuts)
        prefix, suffix = prefix_mark + text[:a], suffix_mark + text[b:]
        spm = order % 100 < suffix_first
        output = b"".join([*((suffix, prefix) if spm else (prefix, suffix)), middle_mark, text[a:b]])
        return lines.n, "spm" if spm else "psm", a_chars, b_chars - a_chars, output

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summarise = chunk_summaries()
        for batch in slices(batches, "text", 4 << 20):
            data, offsets = text_bytes(batch.column("text"))
            ends = chunk_ends(data, offsets)
            data, starts, at = data.tobytes(), [0, *ends.tolist()], np.searchsorted(ends, offsets).tolist()
            # Chunk i runs from starts[i] to starts[i + 1]; a text's first chunk follows the end of the text before it.
            first = [i + (o > 0) for i, o in zip(at, offsets.tolist())]
            rows = []
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                chunks = [data[starts[i] : starts[i + 1]] for i in range(first[k], first[k + 1])]
                rows.append(rearranged(doc_id, data[offsets[k] : offsets[k + 1]], chunks, summarise))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            n, form, prefix_chars, middle_chars, output = (pa.array(c, kind) for c, kind in zip(zip(*rows), kinds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n, form, prefix_chars, middle_chars, pc.cast(output, pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(rearrange, OUTPUT)


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output was made from.  A rearranged text holds each mark once."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    first, second, middle = (F.get(parts, i) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def rearranged_digests(docs: DataFrame, **options) -> DataFrame:
    """:func:`fill_in_middle` with SHA-256 digests of each output and of the text restored from it."""
    made = fill_in_middle(docs, **options)
    restored = restored_text(F.col("output"), F.col("form"), options.get("marks", MARKS))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
