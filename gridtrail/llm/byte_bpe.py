"""Byte-level BPE encoding and decoding through a sentencepiece model built from a rank file.

The rank file lists byte strings in merge order.  Each byte is mapped to a
letter of its own, so that the vocabulary becomes a sentencepiece BPE model:
pieces scored by negative rank, no normalisation, no added prefix.  The model
is serialised directly in its protocol-buffer format.  Texts are cut by the
split pattern, every piece is encoded by that model, and ids are decoded by
looking their bytes up.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.llm.text_arrays import slices

#: How this vocabulary cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes 0 to 255 stand as the letters from this code point on.
FIRST_LETTER = 0x100
#: Split pieces kept for reuse in a worker, and the longest one kept, in characters.
KEPT_PIECES, KEPT_LENGTH = 400_000, 40


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a length-delimited value."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def as_letters(data: bytes) -> str:
    """Each byte as its letter."""
    return data.decode("latin-1").translate(_LETTERS)


_LETTERS = {b: FIRST_LETTER + b for b in range(256)}


def serialise_model(tokens: list[str]) -> bytes:
    """A sentencepiece BPE model whose ids are the positions in ``tokens``; one unknown piece follows them."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, t.encode()) + _field(2, float(-rank)) + _field(3, normal) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    # No begin, end or padding piece: -1 as a 64-bit varint.
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteCodec:
    """Encodes texts to ids and ids back to bytes."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[t] for t in self.tokens] != list(range(len(self.tokens))):
            raise ValueError("ranks must run from 0 without gaps")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialise_model([as_letters(t) for t in self.tokens]))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.kept: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        pieces = self.split(text)
        kept = self.kept
        try:
            return np.frombuffer(b"".join(map(kept.__getitem__, pieces)), "<u4")
        except KeyError:
            pass
        if len(kept) > KEPT_PIECES:
            kept.clear()
        new = list({p for p in pieces if p not in kept})
        encoded = self.processor.encode([as_letters(p.encode()) for p in new], num_threads=1)
        kept.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in encoded)))
        out = np.frombuffer(b"".join(map(kept.__getitem__, pieces)), "<u4")
        for p in new:
            if len(p) > KEPT_LENGTH:
                del kept[p]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def byte_codec(rank_file: str) -> ByteCodec:
    return ByteCodec(rank_file)


def byte_bpe_ids(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every whole text, as an array, with the bytes they decode to.

    One row per input row.  A null or empty text has no ids and decodes to
    nothing.  Other columns are not read.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(rank_file)
        for batch in slices(batches, "text", 2 << 20):
            ids = [codec.encode(t) for t in pc.fill_null(batch.column("text"), "").to_pylist()]
            lists = pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(map(codec.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return _rows(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def byte_bpe_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and SHA-256 digests of the ids (little-endian, 32 bits each) and of the decoded bytes.

    The same encoding as :func:`byte_bpe_ids`, digested where it is made so
    that no ids leave the task.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_codec(rank_file)
        for batch in slices(batches, "text"):
            rows = []
            for text in pc.fill_null(batch.column("text"), "").to_pylist():
                ids = codec.encode(text)
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _rows(docs, id_col, text_col).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
