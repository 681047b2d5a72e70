"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a token is a mix of its share after the previous word, its
share among all tokens, and an equal share for every known token and one
unknown.  The weights of the mix depend on how often the previous word was
seen, and are learned by expectation-maximisation on held-out counts: those of
all training documents, each with its own counts taken out first.

Documents are cut into blocks.  Each block asks for the corpus counts of its
distinct words and word pairs.  The keys go to buckets by value, where the
blocks' training counts are added up, and the totals come back in the order in
which the block asked.  So the counts cover the whole corpus, while no task
holds more than a block or a bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrail.llm import text_arrays as ta
from gridtrail.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from gridtrail.llm.storage import bucket_count, stored

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: Stand-ins for the start and the end of a text.
BEGIN, END = np.uint64(0x5BD1E995AB12F0C2), np.uint64(0x2545F4914F6CDD1C)
#: Keys of single tokens are odd, those of pairs even.
ODD = np.uint64(1)
#: Probabilities are told apart in steps of one eighth of a bit while the weights are learned.
STEPS = 8
CONTEXTS = 48

BLOCKS = "trained boolean, block string, docs binary, lengths binary, tokens binary, vocabulary binary"


@dataclass(frozen=True)
class Interpolation:
    """Weights (pair, token, unknown) for each frequency class of the previous word, and the corpus sizes."""

    weights: np.ndarray
    tokens: int
    distinct: int


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as positions in a block's own vocabulary; training documents get blocks of their own."""
    for batch in ta.slices(batches, "text", BLOCK_BYTES):
        for trained in (True, False):
            part = batch.filter(pa.array(batch.column("trained").to_numpy(zero_copy_only=False).astype(bool) == trained))
            if not part.num_rows:
                continue
            data, offsets = ta.text_bytes(part.column("text"))
            data = ta.LOWER[data]
            starts, ends, words = ta.word_spans(data, offsets)
            # Each text ends with an end token.
            hashes = np.insert(ta.word_hashes(data, starts, ends), words[1:], END)
            vocabulary, tokens = np.unique(hashes, return_inverse=True)
            row = [trained, uuid.uuid4().hex, pack(ta.doc_ids(part.column("doc_id"))), pack(np.diff(words) + 1), pack(tokens.astype(np.uint32)), pack_sorted(vocabulary)]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["trained", "block", "docs", "lengths", "tokens", "vocabulary"])


class Block:
    """A block's documents and the keys it asks for."""

    def __init__(self, row: dict):
        self.docs, self.lengths = unpack(row["docs"], np.int64), unpack(row["lengths"], np.int64)
        self.trained = np.full(len(self.docs), row["trained"])
        vocabulary, tokens = unpack_sorted(row["vocabulary"]), unpack(row["tokens"], np.uint32)
        first = np.cumsum(self.lengths) - self.lengths
        previous = np.empty(len(tokens), np.uint64)
        previous[1:] = vocabulary[tokens[:-1]]
        previous[first] = BEGIN
        single = np.append(vocabulary, BEGIN) | ODD
        pairs, pair_of = np.unique(ta.paired(previous, vocabulary[tokens]) & ~ODD, return_inverse=True)
        self.keys = np.concatenate([single, pairs])
        order = np.argsort(self.keys, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.keys = self.keys[order]
        #: Where each token's own key, its pair's key and its context's key lie.
        self.token, self.pair = place[tokens], place[len(single) + pair_of]
        self.context = np.empty(len(tokens), np.int64)
        self.context[1:] = self.token[:-1]
        self.context[first] = place[len(vocabulary)]
        self.first, self.doc_of = first, np.repeat(np.arange(len(self.docs)), self.lengths)

    def training_counts(self) -> np.ndarray:
        """How often each key occurs in the block's training documents."""
        used = self.trained[self.doc_of]
        begins = self.context[self.first[self.trained]]
        return sum(np.bincount(x, minlength=len(self.keys)) for x in (self.token[used], self.pair[used], begins)).astype(np.uint32)

    def own_counts(self, place: np.ndarray) -> np.ndarray:
        """For each token, how often the key at ``place`` occurs at such places of its document."""
        _, inverse, count = np.unique(place * len(self.docs) + self.doc_of, return_inverse=True, return_counts=True)
        return count[inverse]


def _ask(buckets: int):
    """Split each block's keys, which are in order, into the buckets' value ranges."""
    width = np.uint64((1 << 64) // buckets + 1)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                counts, bucket = block.training_counts(), (block.keys // width).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
                parts = [(row["block"], int(bucket[a]), pack_sorted(block.keys[a:b]), pack(counts[a:b])) for a, b in zip(cuts, cuts[1:])]
                kinds = (pa.string(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*parts), kinds)], ["block", "bucket", "keys", "counts"])

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of a bucket, and give every block its totals; one row without a block holds the sizes."""
    asked = [unpack_sorted(k) for k in table.column("keys").to_pylist()]
    counts = [unpack(c, np.uint32) for c in table.column("counts").to_pylist()]
    keys, inverse = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(inverse, weights=np.concatenate(counts), minlength=len(keys)).astype(np.int64)
    words = ((keys & ODD) == 1) & (keys != BEGIN | ODD)
    ends = np.cumsum([len(a) for a in asked])
    back = [pack(totals[part]) for part in np.split(inverse, ends[:-1])]
    return pa.table(
        [
            pa.array([*table.column("block").to_pylist(), None], pa.string()),
            pa.array([*table.column("bucket").to_pylist(), None], pa.int32()),
            pa.array([*back, None], pa.binary()),
            pa.array([*[None] * len(back), int(totals[words].sum())], pa.int64()),
            pa.array([*[None] * len(back), int((totals[words] > 0).sum())], pa.int64()),
        ],
        ["block", "bucket", "totals", "tokens", "distinct"],
    )


def _totals(row: dict) -> np.ndarray:
    return np.concatenate([unpack(t["totals"], np.int64) for t in sorted(row["answers"], key=lambda t: t["bucket"])])


def _shares(pair: np.ndarray, context: np.ndarray, token: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The frequency class of each context, and the maximum-likelihood shares of the pair and of the token."""
    level = np.minimum(CONTEXTS - 1, np.ceil(np.log2(np.maximum(context, 0) + 1))).astype(np.int64)
    return level, np.where(context > 0, pair / np.maximum(context, 1), 0.0), token / max(1, tokens)


def _held_out(tokens: int):
    """Count held-out tokens by context class and by their two shares, each document's own counts taken out."""
    step = lambda share: np.where(share > 0, np.round(-np.log2(np.maximum(share, 1e-300)) * STEPS), -1).astype(np.int64)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, totals = Block(row), _totals(row)
                own = [totals[p] - block.own_counts(p) for p in (block.pair, block.context, block.token)]
                level, pair, token = _shares(*own, tokens)
                cells, n = np.unique(np.stack([level, step(pair), step(token)]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in cells), pa.array(n)], ["level", "pair", "token", "n"])

    return count


def learned_weights(level: np.ndarray, shares: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation of the mix for each context class; ``shares`` has a column for each part of the mix.

    Every class starts from, and is held by ten tokens' worth of, the mix
    learned over all classes together.
    """
    overall = np.full(3, 1 / 3)
    for _ in range(rounds if len(n) else 0):
        part = shares * overall
        overall = (part / part.sum(1, keepdims=True) * n[:, None]).sum(0) + 1e-6
        overall /= overall.sum()
    weights = np.tile(overall, (CONTEXTS, 1))
    for _ in range(rounds if len(n) else 0):
        part = shares * weights[level]
        part *= (n / part.sum(1))[:, None]
        sums = np.stack([np.bincount(level, part[:, k], CONTEXTS) for k in range(3)], 1) + 10 * overall
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _score(model: Interpolation):
    n, v = model.tokens, model.distinct

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, totals = Block(row), _totals(row)
                pair, context, token = totals[block.pair], totals[block.context], totals[block.token]
                level, p2, p1 = _shares(pair, context, token, n)
                weights = model.weights[level]
                # A context never seen leaves its weight to the other two parts.
                usable = np.where(context > 0, 1.0, weights[:, 1] + weights[:, 2])
                p = (weights[:, 0] * p2 + weights[:, 1] * p1 + weights[:, 2] / (v + 1)) / usable
                base = np.log10((token + 0.5) / (n + 0.5 * (v + 1)))
                per_doc = lambda x: np.bincount(block.doc_of, x, len(block.docs))
                columns = [block.docs, block.lengths, per_doc(token > 0).astype(np.int64), np.full(len(block.docs), n), per_doc(base), per_doc(np.log10(p))]
                out = [pa.array(c) for c in columns]
                out[0] = pa.array(block.docs, mask=block.docs == np.iinfo(np.int64).min)
                yield pa.RecordBatch.from_arrays([out[0], pa.array(~block.trained), *out[1:]], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def language_model_scores(docs: DataFrame, folds: int = 5, held_out_fold: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text under a model of the training texts.

    A document's fold is the CRC-32 of its id's digits modulo ``folds``.  The
    model and the weights of its mix are learned from all folds but
    ``held_out_fold``.  Tokens are the lower-cased words and one end
    token.  ``base_score`` is the score of an add-one-half unigram model.

    One row per input row.  A null or empty text is the end token alone.  A
    null id counts as an empty string for its fold.  Without training texts
    every token is unknown.
    """
    fold = F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("long").cast("string"), F.lit("")).cast("binary")), F.lit(folds))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), (fold != held_out_fold).alias("trained"))
    blocks = stored(rows.mapInArrow(_blocks, BLOCKS), "blocks")
    asked = blocks.mapInArrow(_ask(2 * bucket_count(docs)), "block string, bucket int, keys binary, counts binary")
    answers = stored(asked.groupBy("bucket").applyInArrow(_answer, "block string, bucket int, totals binary, tokens long, distinct long"), "counts")
    sizes = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct")).first()

    by_block = answers.where("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("bucket", "totals")).alias("answers"))
    answered = lambda part: part.join(by_block, "block")
    counted = answered(blocks.where("trained")).mapInArrow(_held_out(sizes["tokens"]), "level long, pair long, token long, n long")
    # At most CONTEXTS times the steps of two probabilities, however large the corpus.
    cells = counted.groupBy("level", "pair", "token").agg(F.sum("n").alias("n")).toPandas().to_numpy(np.int64).reshape(-1, 4)
    share = lambda steps: np.where(steps >= 0, 2.0 ** (-steps / STEPS), 0.0)
    shares = np.stack([share(cells[:, 1]), share(cells[:, 2]), np.full(len(cells), 1 / (sizes["distinct"] + 1))], 1)
    model = Interpolation(learned_weights(cells[:, 0], shares, cells[:, 3]), sizes["tokens"], sizes["distinct"])
    return answered(blocks).mapInArrow(_score(model), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
