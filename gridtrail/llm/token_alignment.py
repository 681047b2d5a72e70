"""Align the tokens of two tokenizers over a corpus, and count which tokens correspond.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, the text divides into groups, and the two tokens that end there are
linked.  How often two token ids are linked in the whole corpus shows which
tokens of one vocabulary stand for which of the other.

Counting works like an external sort.  Each slice of documents writes a run:
its records of linked pair and document, ordered by the second tokenizer's id
and compressed.  The runs' pairs are dealt into partitions by that id.  In a
partition a heap merges all runs at once, so a pair's counts arrive together
and the pairs of an id follow each other, which gives each id's highest count.
The sums go back to every run in its own order, where each document adds up
what its links are worth.  A pair costs one entry for each run, however often
it occurs, so no frequent token fills a partition.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, count, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.llm.byte_bpe import SPLIT_PATTERN
from gridtrail.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from gridtrail.llm.storage import bucket_count, stored
from gridtrail.llm.text_arrays import slices
from gridtrail.llm.word_bpe import byte_characters

#: A linked pair as one number: the second tokenizer's id above these bits, the first one's below.
ID_BITS = 32
#: Text in a run, in bytes.
RUN_TEXT = 4 << 20
#: Compressed pairs that a task gathers before it sends them to their partitions, in bytes.
GATHERED = 64 << 20


class ByteTokens:
    """A byte-level BPE tokenizer file; the strings of its special tokens are ordinary text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        special = {t["content"] for t in settings["added_tokens"]}
        vocabulary, characters = settings["model"]["vocab"], byte_characters()
        merged = [vocabulary[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in settings["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids must follow the order of the merges")
        self.path = path
        self.bytes = {i: bytes(map(characters.__getitem__, token)) for token, i in vocabulary.items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={b: i for i, b in self.bytes.items()}, special_tokens={})

    @functools.cached_property
    def by_file(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its split pattern gives up on very long white space
            return np.array(self.by_file.encode(text, add_special_tokens=False).ids, np.uint32)


class PieceTokens:
    """A sentencepiece model and the bytes of its pieces."""

    def __init__(self, path: str):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_file=path)
        piece = lambda i: bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode()
        self.bytes = {i: piece(i) for i in range(p.get_piece_size())}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def _lengths(tokens: dict[int, bytes]) -> np.ndarray:
    out = np.zeros(max(tokens) + 1, np.int64)
    out[list(tokens)] = [len(b) for b in tokens.values()]
    return out


@dataclass
class Aligned:
    """The tokens of several texts and where the groups end; a text's arrays lie between its offsets."""

    a: np.ndarray
    b: np.ndarray
    #: Offsets of the texts in ``a`` and ``b``.
    a_texts: np.ndarray
    b_texts: np.ndarray
    #: Position of each group's last token in ``a`` and ``b``.
    a_last: np.ndarray
    b_last: np.ndarray

    @property
    def group_texts(self) -> np.ndarray:
        """Offsets of the texts in the groups."""
        return np.searchsorted(self.a_last, self.a_texts)


class Aligner:
    """Encodes texts with both tokenizers and finds where their tokens end together."""

    def __init__(self, byte_file: str, piece_file: str):
        self.first, self.second = ByteTokens(byte_file), PieceTokens(piece_file)
        self.lengths = _lengths(self.first.bytes), _lengths(self.second.bytes)
        self.n_ids = max(map(len, self.lengths))
        # Every id with each sign that can follow it.
        self.written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(self.n_ids)], pa.large_string())

    def align(self, texts: list[str]) -> Aligned:
        """A text whose tokens do not give back a space and the text has none here."""
        first, second = [], []
        for text, ids in zip(texts, self.second.encode(texts)):
            whole = " " + text
            if not text or b"".join(map(self.second.bytes.__getitem__, ids)) != whole.encode():
                first.append(np.zeros(0, np.uint32))
                second.append([])
            else:
                first.append(self.first.encode(whole))
                second.append(ids)
        a_texts, b_texts = (np.cumsum([0, *map(len, side)]) for side in (first, second))
        a = np.concatenate([np.zeros(0, np.uint32), *first]).astype(np.int64)
        b = np.fromiter(chain.from_iterable(second), np.int64, int(b_texts[-1]))
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        at = np.searchsorted(b_ends, a_ends)
        together = b_ends[at] == a_ends if len(b) else np.zeros(0, bool)
        return Aligned(a, b, a_texts, b_texts, np.flatnonzero(together), at[together])

    def groups(self, x: Aligned) -> Iterator[memoryview]:
        """The groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = (np.searchsorted(last, np.arange(len(ids))) for last, ids in ((x.a_last, x.a), (x.b_last, x.b)))
        order = np.empty(len(x.a) + len(x.b), np.int64)
        # A token stands behind all tokens of earlier groups, and one of the second tokenizer behind its group's first ones too.
        order[np.arange(len(x.a)) + np.append(0, x.b_last + 1)[a_group]] = x.a + self.n_ids * (x.a_last[a_group] == np.arange(len(x.a)))
        order[np.arange(len(x.b)) + x.a_last[b_group] + 1] = x.b + 2 * self.n_ids * (x.b_last[b_group] == np.arange(len(x.b)))
        _, offsets, data = self.written.take(pa.array(order)).buffers()
        ends = np.frombuffer(offsets, np.int64)[x.a_texts + x.b_texts].tolist() if len(order) else [0] * len(x.a_texts)
        data = memoryview(data) if len(order) else memoryview(b"")
        return (data[start : max(start, end - 1)] for start, end in zip(ends, ends[1:]))


@functools.lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def token_groups(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, groups``: the token ids of both tokenizers for every whole text, grouped where they end together.

    Groups are written as ``a1,a2|b1;a3|b2,b3``.  They are empty for null and
    empty texts and for those that the second tokenizer does not give back.
    """

    def group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(byte_file, piece_file)
        for batch in slices(batches, "text", RUN_TEXT):
            written = tokens.groups(tokens.align(pc.fill_null(batch.column("text"), "").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([str(g, "ascii") for g in written], pa.string())], ["doc_id", "groups"])

    return _rows(docs, id_col, text_col).mapInArrow(group, "doc_id long, groups string")


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


RUN = "run long, docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,groups_sha256:string>>, pairs binary, counts binary, holders binary, places binary, times binary"


def _write_runs(byte_file: str, piece_file: str):
    """Each slice's documents, its linked pairs in order with their counts, and which documents hold each pair how often."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(byte_file, piece_file)
        runs = count(TaskContext.get().partitionId() << 32)
        for batch in slices(batches, "text", RUN_TEXT):
            x = tokens.align(pc.fill_null(batch.column("text"), "").to_pylist())
            written = [sha256(g).hexdigest() if len(g) else "" for g in tokens.groups(x)]
            n_groups = np.diff(x.group_texts)
            pairs, which = np.unique(x.b[x.b_last] << ID_BITS | x.a[x.a_last], return_inverse=True)
            held, times = np.unique(which * batch.num_rows + np.repeat(np.arange(batch.num_rows), n_groups), return_counts=True)
            holders = np.bincount(held // batch.num_rows, minlength=len(pairs))
            columns = [batch.column("doc_id"), *map(pa.array, (np.diff(x.a_texts), np.diff(x.b_texts), n_groups)), pa.array(written, pa.string())]
            docs = pa.StructArray.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
            packed = [pack_sorted(pairs.view(np.uint64)), *(pack(c.astype(np.int32)) for c in (np.bincount(which, minlength=len(pairs)), holders, held % batch.num_rows, times))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(runs)]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs), *(pa.array([p], pa.binary()) for p in packed)],
                ["run", "docs", "pairs", "counts", "holders", "places", "times"],
            )

    return write


def _parts(pairs: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each pair, by the last digit of its second id."""
    return (pairs >> ID_BITS) % parts


def _deal_pairs(parts: int):
    """Gather the pairs of many runs by partition, one row for each partition."""

    def rows(gathered: dict[int, list[dict]]) -> pa.RecordBatch:
        kind = pa.list_(pa.struct([("run", pa.int64()), ("pairs", pa.binary()), ("counts", pa.binary())]))
        return pa.RecordBatch.from_arrays([pa.array(list(gathered), pa.int32()), pa.array(list(gathered.values()), kind)], ["part", "runs"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = defaultdict(list), 0
        for batch in batches:
            for run in batch.to_pylist():
                pairs, counts = unpack_sorted(run["pairs"]).view(np.int64), unpack(run["counts"], np.int32)
                part = _parts(pairs, parts)
                for k in np.unique(part).tolist():
                    mine = part == k
                    gathered[k].append({"run": run["run"], "pairs": pack_sorted(pairs[mine].view(np.uint64)), "counts": pack(counts[mine])})
                size += len(run["pairs"]) + len(run["counts"])
                if size > GATHERED:
                    yield rows(gathered)
                    gathered, size = defaultdict(list), 0
        if gathered:
            yield rows(gathered)

    return deal


ANSWER = "run long, part int, totals binary, best binary"


def _merge_runs(key: tuple, table: pa.Table) -> pa.Table:
    """Merge the runs of a partition; each gets its pairs' counts in all runs, and which are the highest of their second id."""
    runs = [run for gathered in table.column("runs").to_pylist() for run in gathered]
    pairs = [unpack_sorted(run["pairs"]).view(np.int64) for run in runs]
    totals = [np.zeros(len(p), np.int64) for p in pairs]
    best = [np.zeros(len(p), bool) for p in pairs]
    streams = [zip(p.tolist(), repeat(k), count(), unpack(run["counts"], np.int32).tolist()) for k, (p, run) in enumerate(zip(pairs, runs))]
    for _, same_id in groupby(heapq.merge(*streams), lambda record: record[0] >> ID_BITS):
        highest, leading = 0, []
        for _, same_pair in groupby(same_id, itemgetter(0)):
            places = list(same_pair)
            total = sum(record[3] for record in places)
            for _, k, at, _ in places:
                totals[k][at] = total
            if total > highest:
                highest, leading = total, []
            if total == highest:
                leading += places
        for _, k, at, _ in leading:
            best[k][at] = True
    n = len(runs)
    columns = [pa.array([run["run"] for run in runs], pa.int64()), pa.array([key[0].as_py()] * n, pa.int32()), pa.array(map(pack, totals), pa.binary()), pa.array(map(pack, best), pa.binary())]
    return pa.table(columns, ["run", "part", "totals", "best"])


REPORT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _add_up(parts: int):
    """Every document's share of what came back to its run."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                value = lambda column: batch.column(column)[k]
                docs = value("docs").values
                answers = sorted(value("answers").as_py() or [], key=itemgetter("part"))
                order = np.argsort(_parts(unpack_sorted(value("pairs").as_py()).view(np.int64), parts), kind="stable")
                worth = np.zeros((2, len(order)), np.int64)
                if len(order):
                    worth[0, order] = np.concatenate([unpack(a["best"], np.bool_) for a in answers])
                    worth[1, order] = np.concatenate([unpack(a["totals"], np.int64) for a in answers])
                holders, places, times = (unpack(value(c).as_py(), np.int32) for c in ("holders", "places", "times"))
                sums = np.zeros((2, len(docs)), np.int64)
                for side in (0, 1):
                    np.add.at(sums[side], places, np.repeat(worth[side], holders) * times)
                doc_id, n_a, n_b, n_groups, digest = docs.flatten()
                yield pa.RecordBatch.from_arrays(
                    [doc_id, n_a, n_b, n_groups, n_groups, pa.array(sums[0]), pa.array(sums[1]), digest], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
                )

    return add_up


def token_alignment(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model correspond in every whole text.

    The first tokenizer reads a space and the text, the second the text, to
    which it adds that space.  Returns per row: ``doc_id``; ``n_a`` and
    ``n_b``, the tokens of each; ``n_groups``, the groups between places where
    tokens of both end; ``n_links``, the pairs of tokens that end there;
    ``n_best``, the links that are the most frequent of their second id in the
    corpus, ties included; ``count_sum``, the links' corpus-wide counts added
    up; and a SHA-256 digest of the groups as :func:`token_groups` writes them.

    Null and empty texts, and those that the second tokenizer does not give
    back, have zeros and an empty digest.  Repeated rows all count and each
    has its row.  Other columns are not read.
    """
    parts = bucket_count(docs)
    runs = stored(_rows(docs, id_col, text_col).mapInArrow(_write_runs(byte_file, piece_file), RUN), "runs")
    dealt = runs.select("run", "pairs", "counts").mapInArrow(_deal_pairs(parts), "part int, runs array<struct<run:long,pairs:binary,counts:binary>>")
    answers = dealt.groupBy("part").applyInArrow(_merge_runs, ANSWER).groupBy("run").agg(F.collect_list(F.struct("part", "totals", "best")).alias("answers"))
    return runs.drop("counts").join(answers, "run", "left").mapInArrow(_add_up(parts), REPORT)
