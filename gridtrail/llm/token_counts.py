"""Count a sentencepiece BPE model's tokens without producing the tokens.

Byte-pair merging with a heap and a linked list: the lowest-ranked adjacent
pair is popped and merged until no pair of the vocabulary is left.  Each merge
removes one symbol, so the count is the number of initial symbols minus the
number of merges.  Characters outside the vocabulary start as their UTF-8 bytes.

No piece of such a vocabulary continues past a space mark, so a text is merged
one space-led segment at a time, and the counts of short segments are kept for
reuse within a worker.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.llm.text_arrays import slices

SPACE_MARK = "▁"
#: Segments kept for reuse, and the longest one kept, in characters.
KEPT_SEGMENTS, KEPT_LENGTH = 400_000, 40


class PieceCounter:
    """Token counts of one model's vocabulary."""

    def __init__(self, model_file: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.processor.get_piece_size())
        special = lambda i: self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i)
        self.ranks = {self.processor.id_to_piece(i): -self.processor.get_score(i) for i in ids if not special(i)}
        inner = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.ranks)
        self.segments = re.compile(".+" if inner else f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+", re.DOTALL)
        self.kept: dict[str, int] = {}

    def merged(self, segment: str) -> int:
        """Tokens of a segment: initial symbols minus merges."""
        ranks, n = self.ranks, len(segment)
        if segment in ranks and n == 1:
            return 1
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(segment[i : i + 2])) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, end = heapq.heappop(heap)
            right = after[left]
            # An entry is stale once either of its two symbols has changed.
            if right >= n or right < 0 or after[right] != end:
                continue
            after[left], after[right] = end, -1
            if end < n:
                before[end] = left
                if (rank := ranks.get(segment[left : after[end]])) is not None:
                    heapq.heappush(heap, (rank, left, after[end]))
            if (at := before[left]) >= 0 and (rank := ranks.get(segment[at:end])) is not None:
                heapq.heappush(heap, (rank, at, end))
            merges += 1
        return sum(1 if c in ranks else len(c.encode()) for c in segment) - merges

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        segments = self.segments.findall(self.processor.normalize(text))
        kept = self.kept
        try:
            return sum(map(kept.__getitem__, segments))
        except KeyError:
            pass
        total = 0
        for segment in segments:
            n = kept.get(segment)
            if n is None:
                n = self.merged(segment)
                if len(segment) <= KEPT_LENGTH:
                    if len(kept) >= KEPT_SEGMENTS:
                        kept.clear()
                    kept[segment] = n
            total += n
        return total


@functools.lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def token_counts(docs: DataFrame, model_file: str, max_tokens: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and whether it exceeds ``max_tokens``.

    One row per input row, repeated rows and null ids included.  A null or
    empty text has 0 bytes and 0 tokens.  Other columns are not read.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_file)
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            n = np.array([counter.count(t) for t in texts.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(n), pa.array(n > max_tokens)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
