"""Score whole texts for toxicity with a recurrent network over overlapping windows.

Each word enters the network as a few numbers learned from labelled texts: how
much more often toxic texts hold the word itself, and its groups of three to
five characters, so that new forms of an offensive stem are recognised.  The
network reads windows of words in both directions and pools them by attention.
A text scores as its worst window.

A label marks a text, not the passage that earned it.  Training therefore
starts from the toxic texts' most suspicious windows, and picks them anew with
the network itself after each round.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrail.llm import gated_network as net
from gridtrail.llm import text_arrays as ta

#: Words in a window, and from the start of one to the next.
WIDTH, STRIDE = 32, 24
#: Features are counted in so many hashed places.
PLACES = 1 << 19
#: Lengths of the character groups; 0 stands for the whole word.
GROUPS = (0, 3, 4, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """How strongly each feature speaks for toxicity, and the network's weights."""

    evidence: np.ndarray
    weights: net.Weights


@dataclass
class Texts:
    """Some texts as windows over their distinct words."""

    windows: np.ndarray
    doc_of: np.ndarray
    #: For each kind of feature: hashed places, and where each distinct word's places begin.
    places: list[tuple[np.ndarray, np.ndarray]]
    tokens: np.ndarray
    token_docs: np.ndarray


def read_texts(column: pa.Array) -> Texts:
    """Cut texts into windows; a text without words has one empty window."""
    data, offsets = ta.text_bytes(column)
    data = ta.LOWER[data]
    starts, ends, words = ta.word_spans(data, offsets)
    _, first, tokens = np.unique(ta.word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    n_words = np.diff(words)
    n_windows = np.maximum(1, -(-(n_words - (WIDTH - STRIDE)) // STRIDE))
    doc_of = np.repeat(np.arange(len(n_words)), n_windows)
    start = words[doc_of] + (np.arange(len(doc_of)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)) * STRIDE
    at = start[:, None] + np.arange(WIDTH)
    inside = at < words[doc_of + 1][:, None]
    windows = np.where(inside, tokens[np.minimum(at, len(tokens) - 1)] if len(tokens) else -1, -1)
    return Texts(windows, doc_of, _places(data, starts[first], ends[first]), tokens, np.repeat(np.arange(len(n_words)), n_words))


def _places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The hashed places of each word's letters as a whole and of its character groups; every word has at least one."""
    letters = ((data >= 97) & (data <= 122)) | (data >= 128)
    # Marks around a word are not part of it.
    before = np.concatenate([[0], np.cumsum(letters)])
    lengths = before[ends] - before[starts]
    only = data[letters]
    begin = before[starts]
    # Words of a slice are not in order of position here, so their letters are gathered.
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    text = np.full(offsets[-1], 32, np.uint8)
    word = np.repeat(np.arange(len(starts)), lengths)
    inner = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    text[offsets[word] + inner] = only[begin[word] + inner]
    out = []
    for size in GROUPS:
        if size:
            grams = ta.window_hashes(text.astype(np.uint64), min(size, len(text))) if len(text) else np.zeros(0, np.uint64)
            n = np.maximum(1, lengths - size + 1)
            which = np.repeat(np.arange(len(starts)), n)
            at = offsets[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            hashes = grams[np.minimum(at, len(grams) - 1)] if len(grams) else grams
        else:
            n = np.ones(len(starts), np.int64)
            hashes = ta.word_hashes(text, offsets[:-1], offsets[1:])
        places = (ta.mixed(hashes + np.uint64(size)) % np.uint64(PLACES)).astype(np.int64)
        out.append((places, np.cumsum(n) - n))
    return out


def word_vectors(texts: Texts, evidence: np.ndarray) -> np.ndarray:
    """For each distinct word the strongest evidence of each kind of feature, and the mean over its character groups."""
    if not len(texts.places[0][1]):
        return np.zeros((0, len(GROUPS) + 1), np.float32)
    strongest = [np.maximum.reduceat(evidence[kind][places], begin) for kind, (places, begin) in enumerate(texts.places)]
    places, begin = texts.places[2]
    mean = np.add.reduceat(evidence[2][places], begin) / np.diff(np.append(begin, len(places)))
    return np.stack([*strongest, mean], 1).astype(np.float32)


def _doc_counts(texts: Texts, label: np.ndarray) -> np.ndarray:
    """For each kind of feature and label, how many texts hold each hashed place."""
    out = np.zeros((len(GROUPS), 2, PLACES), np.int32)
    pairs = np.unique(texts.token_docs * (len(texts.places[0][1]) + 1) + texts.tokens)
    docs, words = np.divmod(pairs, len(texts.places[0][1]) + 1)
    for kind, (places, begin) in enumerate(texts.places):
        n = np.diff(np.append(begin, len(places)))[words]
        at = np.repeat(begin[words], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        held = np.unique(np.repeat(docs, n) * PLACES + places[at])
        for value in (0, 1):
            out[kind, value] = np.bincount((held % PLACES)[label[held // PLACES] == value], minlength=PLACES)
    return out


def _evidence(toxic: np.ndarray, clean: np.ndarray, odds: float) -> np.ndarray:
    """Shrunken log-odds that a text with a feature is toxic, relative to all texts; few texts say little."""
    return np.clip(np.log((toxic + 2 * odds) / (clean + 2) / odds), -3, 6).astype(np.float32)


def fit_model(texts: pa.Array, label: np.ndarray, rounds: int = 2, epochs: int = 2) -> ToxicityModel:
    """Learn the features' evidence and the network from labelled texts."""
    read = read_texts(texts)
    counts = _doc_counts(read, label)
    odds = (label.sum() + 1) / ((1 - label).sum() + 1)
    toxic, clean = counts[:, 1], counts[:, 0]
    # In training a text must not vouch for itself: its own count is taken out.
    own = [_evidence(toxic, np.maximum(clean - 1, 0), odds), _evidence(np.maximum(toxic - 1, 0), clean, odds)]
    vectors = np.vstack([word_vectors(read, e) for e in own])
    windows = np.where((read.windows >= 0) & (label[read.doc_of] == 1)[:, None], read.windows + len(vectors) // 2, read.windows)
    strength = np.append(vectors[:, :4].sum(1), -99.0)
    suspicion = np.sort(strength[windows], 1)[:, -2:].sum(1) if len(vectors) else np.zeros(len(windows))
    weights, draw = net.new_weights(len(GROUPS) + 1), np.random.default_rng(7)
    for turn in range(rounds):
        order = np.lexsort((-suspicion, read.doc_of))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(read.doc_of[order], read.doc_of[order])
        # The worst window of every text, and of clean texts some others too.
        chosen = np.flatnonzero((rank == 0) | (label[read.doc_of] == 0) & ((rank < 3) | (draw.random(len(rank)) < 0.1)))
        y = label[read.doc_of[chosen]].astype(np.float32)
        weight = np.where(y == 1, (len(y) - y.sum() + 1) / (y.sum() + 1) * 0.5, 1).astype(np.float32)
        # Windows without words are clean.
        empty = max(1, len(y) // 50)
        picked = np.vstack([windows[chosen], np.full((empty, WIDTH), -1)])
        y, weight = (np.append(x, np.full(empty, v, np.float32)) for x, v in ((y, 0), (weight, 1)))
        weights = net.train(weights, vectors, picked, y, weight, min(50, max(epochs, 12_000 // len(picked))), seed=turn)
        suspicion = net.logits(weights, vectors, windows)
    return ToxicityModel(_evidence(toxic, clean, odds), weights)


def scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The highest window score of each text."""
    read = read_texts(texts)
    if not len(texts):
        return np.zeros(0)
    found = net.logits(model.weights, word_vectors(read, model.evidence), read.windows)
    worst = np.maximum.reduceat(found, np.searchsorted(read.doc_of, np.arange(len(texts))))
    return 1 / (1 + np.exp(-worst.astype(np.float64)))


def fold(id_col: str, folds: int) -> Column:
    """CRC-32 of an id's digits modulo ``folds``; a null id counts as an empty string."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("long").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def training_part(max_bytes: int) -> Column:
    """What a labelled text gives for fitting: all of it, a part, or null."""
    # A character takes four bytes at most.
    length = F.lit(max_bytes // 4)
    start = F.pmod(F.xxhash64("doc_id"), F.char_length("text") - length + 1).cast("int") + 1
    part = F.when(F.col("toxic") == 0, F.substring("text", start, length))
    return F.when(F.octet_length("text") <= max_bytes, F.col("text")).otherwise(part)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 4000, max_bytes: int = 16_384, folds: int = 3, held_out_fold: int = 1) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled texts outside the held-out fold.

    ``sample`` bounds the number of texts of either label, half of it each, and
    ``max_bytes`` the length of what is read of a text.  A longer clean text
    gives a part drawn by its id, as all of it is clean.  A longer toxic one
    gives none, as nothing tells which part is toxic.  Texts without a label
    take no part.  Without any labelled text the model knows nothing and scores
    all texts alike.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out_fold))
    drawn = [usable.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for value in (0, 1)]
    # At most ``sample`` rows of two numbers.
    few = F.broadcast(drawn[0].unionByName(drawn[1]))
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(few, "doc_id").select("doc_id", training_part(max_bytes).alias("text"), "toxic").where("text IS NOT NULL")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        model = fit_model(table.column("text").combine_chunks(), table.column("toxic").to_numpy().astype(np.int64))
        return pa.table([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    # One task learns from the whole sample, which is bounded; the driver gets the finished model only.
    fitted = rows.groupBy().applyInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit_model(pa.array([], pa.string()), np.zeros(0, np.int64))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, folds: int = 3, held_out_fold: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The score of every whole text, and whether it reaches the threshold.

    One row per input row.  A null or empty text scores as a window without
    words.  Only the text enters the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text", 4 << 20):
            found = scores(batch.column("text"), shared.value)
            columns = [pa.array(found), pa.array((found >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), (fold(id_col, folds) == held_out_fold).alias("held_out"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def without_toxic_texts(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, text_col, 4 << 20):
            yield batch.filter(pa.array(scores(batch.column(text_col), shared.value) < threshold))

    return docs.mapInArrow(keep, docs.schema)
