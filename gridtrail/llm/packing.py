"""Pack documents into sequences of a fixed number of tokens, with proven bounds.

Documents are tokenised and cut into pieces no longer than a sequence.  The
pieces are dealt into partitions, and each partition is packed by best-fit
decreasing: the longest piece first, each into the fullest sequence that still
has room.  Dual-feasible functions give a lower bound of the sequences that a
partition needs.  A partition that meets its bound is done.  The others
exchange the pieces of their emptiest sequences and are packed again, and the
new packing is used where it needs fewer sequences.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.llm.storage import stored
from gridtrail.llm.text_arrays import slices
from gridtrail.llm.word_bpe import word_tokenizer

#: Pieces packed together in one partition.
PARTITION_PIECES = 32_768
#: One in so many sequences of a partition with a gap, the emptiest ones, is packed again with those of as many partitions.
EXCHANGED = 8

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and cut it into pieces of ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``, and ``ids`` as an
    array if asked for.  A null or empty text is the end id alone.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in slices(batches, "text", 2 << 20):
            rows = []
            encoded = tokenizer.encode(pc.fill_null(batch.column("text"), "").to_pylist())
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                for at in range(0, len(ids), size):
                    part = ids[at : at + size]
                    rows.append((doc, at // size, at // 4, len(part) // 4, zlib.crc32(part), *[np.frombuffer(part, "<u4").astype(np.int32)] * with_ids))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room for exactly r more tokens
    used = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, used
            used += 1
        bins[i], offsets[i] = at, capacity - room
        if left := room - length:
            by_room[left].append(at)
            rooms |= 1 << left
    return bins, offsets, used


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the sequences needed, the best over two families of dual-feasible functions.

    The first, for each threshold t up to half the capacity, counts pieces
    longer than ``capacity - t`` as whole sequences and ignores those shorter
    than t.  The second rounds pieces down to multiples of ``capacity / (k + 1)``.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    tokens, pieces = np.cumsum(count * size), np.cumsum(count)
    t = np.arange(capacity // 2 + 1)
    middle = tokens[capacity - t] - np.where(t > 0, tokens[t - 1], 0)
    best = int(np.max(-(-middle // capacity) + pieces[-1] - pieces[capacity - t]))
    for k in range(1, 33):
        scaled = (k + 1) * size
        whole = scaled % capacity == 0
        # In units of 1 / (k * capacity) of a sequence.
        value = np.where(whole, k * size, scaled // capacity * capacity)
        best = max(best, int(-(-np.sum(count * value) // (k * capacity))))
    return best


PLACED = PIECES + ", sequence_id long, offset long, gap boolean"


def _placed(table: pa.Table, base: int, lengths: np.ndarray, bins: np.ndarray, offsets: np.ndarray, capacity: int, used: int) -> pa.Table:
    """Add where each piece lies; ``gap`` marks the pieces that a partition with a gap gives to exchange."""
    gap = np.zeros(len(lengths), bool)
    if used > fewest_sequences(lengths, capacity):
        filled = np.bincount(bins, weights=lengths, minlength=used)
        emptiest = np.argsort(filled, kind="stable")[: -(-used // EXCHANGED)]
        gap = np.isin(bins, emptiest[filled[emptiest] < capacity])
    return pa.table([*(table.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")), pa.array(bins + base), pa.array(offsets), pa.array(gap)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "gap"])


def pack_pieces(pieces: DataFrame, capacity: int = 4096, rounds: int = 3) -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` tokens as the method finds.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each
    other without gaps.  Each exchange takes only what partitions that miss
    their bound give, so it shrinks, and it never needs more sequences than
    before.  An empty table gives an empty one.
    """
    pieces = stored(pieces, "pieces")
    groups = -(-pieces.count() // PARTITION_PIECES) or 1
    if rounds >= 1 << 14 or groups >= 1 << 24:
        raise ValueError("too many partitions for one packing")

    def first(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        bins, offsets, used = best_fit_decreasing(lengths, capacity)
        return _placed(table, key[0].as_py() << 24, lengths, bins, offsets, capacity, used)

    def again(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        bins, offsets, used = best_fit_decreasing(lengths, capacity)
        if used < len(table.column("sequence_id").unique()):
            return _placed(table, key[0].as_py() << 24, lengths, bins, offsets, capacity, used)
        return table.drop_columns(["_group"])

    group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(0)), F.lit(groups))
    placed = stored(pieces.withColumn("_group", group).groupBy("_group").applyInArrow(first, PLACED), "packed")
    done = []
    for turn in range(1, rounds + 1):
        done.append(placed.where(~F.col("gap")))
        open_pieces = placed.where("gap")
        left = open_pieces.count()
        groups = -(-left // PARTITION_PIECES)
        # One group was packed as a whole before: packing it again changes nothing, unless it gathers several.
        if not left or (turn > 1 and groups == 1 and previous == 1):
            break
        previous = groups
        # Whole sequences move, so that a group can fall back on the packing that it got.
        group = F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups)) + F.lit(turn << 24)
        placed = stored(open_pieces.withColumn("_group", group).groupBy("_group").applyInArrow(again, PLACED), "packed")
    else:
        open_pieces = placed
    result = functools.reduce(DataFrame.unionByName, done, open_pieces)
    return result.drop("gap")


def with_token_ids(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The placements with each piece's token ids, from the pieces they were made of.

    Laid out by ``sequence_id`` and ``offset`` they are the training sequences.
    Equal pieces of rows that share an id have equal token ids.
    """
    key = ["doc_id", "piece", "length", "ids_crc32"]
    ids = pieces.select(*[F.col(c).alias(f"_{c}") for c in key], "ids").dropDuplicates([f"_{c}" for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return placed.join(ids, same).drop(*[f"_{c}" for c in key])


def packed_sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The token ids of every packed sequence, from the placements and the pieces with their ids."""
    rows = with_token_ids(placed, pieces).groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("rows"))
    return rows.select("sequence_id", F.flatten(F.col("rows.ids")).alias("ids"))
