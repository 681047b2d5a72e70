"""The text operators against brute force, on small made-up rows that include odd ones."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridtrail.llm import byte_bpe, gated_network, jaccard_join, language_model, license_scan, packing, quality_rules, substring_dedup, token_counts, topk_search, toxicity

SCHEMA = "doc_id long, text string, n_tokens string, score string, set string, word string, _removed string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, near copies, few words, odd characters, nulls, repeats and a long one."""
    draw = random.Random(5)
    words = [draw.choice("abcdefgh") + draw.choice(["ing", "é", "漢", "", "THE"]) + str(draw.randint(0, 30)) for _ in range(400)]
    passage = words[:45]
    rows = [None, "", " \n\t ", "one", "Two words", "All rights reserved", "x CC-BY\ncc by general public\tlicense.", "Released under the MIT License.", "a" * 3000, "😀 the end </s> <|endoftext|> ▁x  y"]
    for i in range(120):
        own = draw.choices(words, k=draw.choice([4, 9, 30, 80]))
        rows.append(" ".join(own + passage[: draw.choice([0, 0, 20, 45])] + own[: draw.choice([0, 5])]))
        if i % 4 == 0:
            near = rows[-1].split(" ")
            near[draw.randrange(len(near))] = "changed"
            rows.append("\n".join(near))
            rows.append(rows[-2])
    rows.append(" ".join(draw.choices(words, k=20_000)))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, *["x"] * 5) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def with_odd_ids(spark):
    return spark.createDataFrame([(None, "a b"), (None, None), (3, "a b"), (3, "a b")], "doc_id long, text string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words_of(text):
    return WORD.findall(text or "")


def test_token_counts_match_the_library(docs, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = by_id(token_counts.token_counts(docs, tokenizer("piece_bpe_32k.model"), max_tokens=500))
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert tuple(found[i])[1:] == (len((text or "").encode()), n, n > 500)


def test_byte_tokens_match_the_library_and_decode(docs, texts):
    import tiktoken

    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.byte_bpe_ids(docs, tokenizer("byte_bpe_50k.tiktoken")))
    digests = by_id(byte_bpe.byte_bpe_digests(docs, tokenizer("byte_bpe_50k.tiktoken")))
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert found[i]["ids"] == ids and bytes(found[i]["decoded"]) == (text or "").encode()
        assert digests[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.document_pieces(docs, tokenizer("word_bpe_49k.json"), capacity=256, with_ids=True).cache()
    placed = packing.pack_pieces(pieces.drop("ids"), capacity=256)
    ids = {(r["doc_id"], r["piece"]): r for r in pieces.collect()}
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        own = [ids[i, k] for k in range(-(-len(expected) // 256))]
        assert [x for r in own for x in r["ids"]] == expected and [r["start"] for r in own] == list(range(0, len(expected), 256))
    sequences = collections.defaultdict(list)
    for r in placed.collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    lengths = np.array([r["length"] for r in ids.values()])
    assert sum(map(len, sequences.values())) == len(ids)
    assert packing.fewest_sequences(lengths, 256) <= len(sequences) <= packing.fewest_sequences(lengths, 256) + 1
    assert sum(len(r["ids"]) for r in packing.packed_sequences(placed, pieces).collect()) == lengths.sum()


def test_partitions_with_gaps_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 40)
    draw = random.Random(2)
    rows = [(i, 0, 0, draw.choice([35, 45, 52, 61]), 0) for i in range(400)]
    placed = packing.pack_pieces(spark.createDataFrame(rows, packing.PIECES), capacity=100).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(400))
    used = collections.Counter()
    for r in placed:
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 100


def test_quality_counts_and_verdict(docs, texts):
    found = by_id(quality_rules.quality_report(docs))
    for i, text in enumerate(texts):
        w = words_of(text)
        runs = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}
    # Made-up junk: one pattern over and over, and characters without any pattern.
    junk = pa.array(["ab" * 4000 + " c" * 12, "".join(random.Random(1).choices([chr(c) for c in range(0x21, 0x7F)], k=9000)) + " d" * 12])
    assert quality_rules.judged(junk, quality_rules.QualityLimits(max_repeated_share=1.0))["kept"].tolist() == [False, False]


def test_short_texts_are_judged_by_compression():
    # Made-up sentences, plain and with each word written twice.
    plain = ["The old ferry crossed a quiet lake before dawn while gulls slept on the pier.", "We walked home in light rain and nobody said a word."]
    doubled = " ".join(f"{w} {w}" for w in "Seven travellers brought honey over frozen mountains".split())
    found = quality_rules.judged(pa.array([*plain, doubled]), quality_rules.QualityLimits())
    assert not found["base_failed"].any() and found["kept"].tolist() == [True, True, False]


def test_long_labelled_texts_give_a_part(spark):
    rows = [(1, "é" * 50, 0), (2, "é" * 51, 0), (3, "é" * 51, 1), (4, "x" * 100, 1), (5, "😀" * 26, 0)]
    parts = spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", toxicity.training_part(100).alias("part"))
    assert dict(parts.collect()) == {1: "é" * 50, 2: "é" * 25, 3: None, 4: "x" * 100, 5: "😀" * 25}


def test_random_pages_and_junk_at_the_end_are_rejected():
    # Made-up pages: random strings of few characters, and sentences of invented words.
    draw = random.Random(4)
    letters = {"hex": "0123456789abcdef", "digits": "0123456789", "short strings": "abcdefghijklmnopqrstuvwxyz0123456789"}
    page = lambda kind, n: " ".join("".join(draw.choices(letters[kind], k=draw.randint(3, 9))) for _ in range(n))
    words = ["".join(draw.choices(["an", "the", "ri", "so", "mel", "tor", "es"], k=draw.randint(1, 4))) for _ in range(500)]
    prose = " ".join(draw.choices(words, k=1500))
    noise = "".join(draw.choices([chr(c) for c in range(0x21, 0x7F)], k=3900))
    cut = prose[: 4096 * 2]
    found = quality_rules.judged(pa.array([*(page(kind, 1500) for kind in letters), prose, cut, f"{cut} {noise}"]), quality_rules.QualityLimits())
    assert not found["base_failed"].any() and found["kept"].tolist() == [False, False, False, True, True, False]
    assert found["odd_chunks"].tolist()[3:] == [0.0, 0.0, pytest.approx(1 / 3)]


def test_license_places_and_templates(docs, texts):
    found = by_id(license_scan.license_labels(docs))
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        at = [(k, label) for p, label in license_scan.PHRASES.items() for k in range(len(w)) if w[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in at]
        assert tuple(found[i])[1:6] == (len(w), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in at})))
    assert found[7]["labels"] == "mit" and found[7]["score"] == 1.0 and found[3]["labels"] == ""


def test_wrapped_license_statements(spark):
    # Made-up documents around the usual wording of licence notices.
    wanted = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files": "mit",
        " * Permission is hereby granted, free of charge, to any person obtaining a copy of\r\n * this software": "mit",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that": "bsd",
        "This work is licensed under a Creative Commons Attribution 4.0\nInternational License": "cc-by",
        "Licensed under the MIT License": "mit",
        "all of it is licensed under the MIT\nLicense": "mit",
        "ein Text mit Zeilen\nLicensed under the Apache License\nmit Dank": "apache",
        "Licensed under the\n\nMIT License": "",
    }
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    found = by_id(license_scan.license_labels(rows))
    assert [found[i]["labels"] for i in range(len(wanted))] == list(wanted.values())


def test_repeated_passages_are_cut(docs, texts):
    found, seen = by_id(substring_dedup.deduplicated_digests(docs, window=20)), set()
    cut = by_id(substring_dedup.without_repeated_passages(docs, window=20))
    for i, text in enumerate(texts):
        w, gone = words_of(text), set()
        for k in range(len(w) - 19):
            run = tuple(w[k : k + 20])
            if run in seen:
                gone.update(range(k, k + 20))
            seen.add(run)
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert tuple(found[i])[1:] == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        assert cut[i]["text"] == (kept if gone else text)


def test_similar_documents_are_grouped(docs, texts):
    sets, group = {}, {}
    for i, text in enumerate(texts):
        w = words_of((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        group[i] = i
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = by_id(jaccard_join.similar_documents(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert {r["doc_id"] for r in jaccard_join.one_of_each_group(docs).collect()} == set(group.values())


def test_common_passages_and_many_near_copies(spark, monkeypatch):
    """Made-up texts of which many are near copies and many more share a passage only."""
    monkeypatch.setattr(jaccard_join, "FEW", 3)
    draw = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(160):
        w = list(base) if i % 2 else base[:30] + [str(draw.random()) for _ in range(draw.choice([3, 8, 40]))]
        for _ in range(draw.choice([0, 1, 2, 3])):
            w[draw.randrange(len(w))] = str(draw.random())
        rows.append((i, " ".join(w)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = by_id(jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["component_id"] for i, r in found.items()} == group


def test_long_texts_that_quote_a_passage_are_not_compared_in_full(spark, monkeypatch):
    """Made-up long texts with a passage in common, of which two are near copies."""
    draw = random.Random(5)
    passage = [f"p{i}" for i in range(600)]
    texts = [" ".join(passage + [str(draw.random()) for _ in range(2900)]) for _ in range(12)]
    texts.append(texts[3].replace("p100 ", "changed "))
    compared, linked = [], jaccard_join._linked

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return linked(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_linked", counted)
    found = by_id(jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {i: r["component_id"] for i, r in found.items()} == {i: 3 if i == 12 else i for i in range(13)}
    assert compared == [1]


def test_language_model(docs, texts):
    found = by_id(language_model.language_model_scores(docs))
    fold = {i: zlib.crc32(str(i).encode()) % 5 for i in range(len(texts))}
    tokens = {i: [*words_of((t or "").translate(LOWER)), None] for i, t in enumerate(texts)}
    counts = collections.Counter(x for i, w in tokens.items() if fold[i] != 1 for x in w)
    n, v = sum(counts.values()), len(counts)
    for i, w in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (fold[i] == 1, len(w), sum(counts[x] > 0 for x in w), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w))


def test_language_model_weights_use_all_training_texts(docs, texts, monkeypatch):
    seen, learn = [], language_model.learned_weights
    monkeypatch.setattr(language_model, "learned_weights", lambda level, shares, n: seen.append(n.sum()) or learn(level, shares, n))
    language_model.language_model_scores(docs)
    assert seen == [sum(len(words_of(t)) + 1 for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1)]


def test_language_model_beats_the_base_on_held_out_texts(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = language_model.language_model_scores(table).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.9 * held[1]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in draw.normal(size=6).round(1)] for _ in range(300)]
    rows = [*enumerate(vectors), (300, None), (301, [1.0, None, 2.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (350, vectors[0]), (400, [0.0] * 6)]
    found = topk_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
        expected += [(q, k + 1, i, -score) for k, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_network_gradients():
    draw = np.random.default_rng(0)
    vectors, label = draw.normal(size=(9, 5)).astype(np.float32), np.array([0, 1, 1, 0.0])
    windows = np.array([[0, 1, 2, 3], [4, 5, -1, -1], [6, -1, -1, -1], [-1, -1, -1, -1]])
    weights = {k: v.astype(np.float64) for k, v in gated_network.new_weights(5).items()}

    def loss():
        x = gated_network.logits(weights, vectors, windows).astype(np.float64)
        return np.mean(np.log1p(np.exp(x)) - label * x)

    for name, gradient in gated_network.gradients(weights, vectors, windows, label, np.ones(4)).items():
        at = (0,) * gradient.ndim
        old, sides = weights[name][at], []
        for step in (0.01, -0.01):
            weights[name][at] = old + step
            sides.append(loss())
        weights[name][at] = old
        assert gradient[at] == pytest.approx((sides[0] - sides[1]) / 0.02, abs=2e-4)


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts; a made-up stem marks the toxic ones, in forms that differ between texts."""
    draw = random.Random(6)
    syllables = ["ka", "lo", "mi", "ter", "un", "sa", "vo", "pel"]
    word = lambda: "".join(draw.choices(syllables, k=draw.choice([1, 2, 3])))
    rows = []
    for i in range(900):
        w = [word() for _ in range(draw.choice([5, 40, 90]))]
        if i % 4 == 0:
            w[draw.randrange(len(w))] = "grzx" + word()
        rows.append((i, " ".join(w), int(i % 4 == 0)))
    rows += [(900, None, 0), (901, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = by_id(toxicity.toxicity_scores(table, model))
    held = [(r["predicted"], rows[i][2]) for i, r in found.items() if r["held_out"]]
    assert {i for i, r in found.items() if r["held_out"]} == {i for i in found if zlib.crc32(str(i).encode()) % 3 == 1}
    assert np.mean([p == t for p, t in held]) > 0.95 and found[900]["score"] == found[901]["score"] < 0.7
    assert {r["doc_id"] for r in toxicity.without_toxic_texts(table, model).collect()} == {i for i, r in found.items() if not r["predicted"]}


OPERATORS = {
    "token counts": lambda d: token_counts.token_counts(d, tokenizer("piece_bpe_32k.model")),
    "byte tokens": lambda d: byte_bpe.byte_bpe_digests(d, tokenizer("byte_bpe_50k.tiktoken")),
    "packing": lambda d: packing.pack_pieces(packing.document_pieces(d, tokenizer("word_bpe_49k.json"))),
    "quality": quality_rules.quality_report,
    "licences": license_scan.license_labels,
    "passages": substring_dedup.deduplicated_digests,
    "similar": jaccard_join.similar_documents,
    "language model": language_model.language_model_scores,
    "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.fit_toxicity(d, d.select("doc_id", F.lit(None).cast("int").alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_ids_and_empty_tables(with_odd_ids, name):
    assert [r["doc_id"] for r in OPERATORS[name](with_odd_ids).orderBy("doc_id").collect()] == [None, None, 3, 3]
    assert OPERATORS[name](with_odd_ids.where("doc_id = 9")).collect() == []
