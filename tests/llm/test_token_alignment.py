"""Token alignment against a plain version with the tokenizers' own libraries, on small made-up rows."""

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridtrail.llm import token_alignment
from gridtrail.llm.word_bpe import byte_characters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["the", "The", "unbelievable", "naïve", "漢字", "😀", "x1", "(see", "e.g.,", "don't", "\n", "\t", "  ", "<|endoftext|>", "</s>", "<s>", "<0x41>", "١٢٣", "Größe", "á"]
    rows = [None, "", " ", "\n\n", "a", "already ▁ marked", "▁", " x", "ﬁne", "\r\nend ", "\x00 zero"]
    rows += [draw.choice([" ", "", "\n"]).join(draw.choices(words, k=draw.choice([3, 40, 200]))) for _ in range(60)]
    return [*rows, rows[-1], "word " * 5000]


def plain(texts):
    """Groups and links of each text by sets of end positions, then counts over all texts."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    characters = byte_characters()
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    rows = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        sides = [[bytes(characters[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
            rows.append((0, 0, [], ""))
            continue
        ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in sides] if len(a) < 1000 else [list(running(side)) for side in sides]
        links, groups, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [side.index(end, k) + 1 for side, k in zip(ends, at)]
            groups.append("|".join(",".join(map(str, ids[k:t])) for ids, k, t in zip((a, b), at, to)))
            links.append((a[to[0] - 1], b[to[1] - 1]))
            at = to
        rows.append((len(a), len(b), links, ";".join(groups)))
    counts = collections.Counter(link for r in rows for link in r[2])
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups) for n_a, n_b, links, groups in rows
    ]


def running(side):
    total = 0
    for token in side:
        total += len(token)
        yield total


def test_alignment_equals_a_plain_version(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, run string, pairs int").repartition(5)
    rows = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.token_alignment(docs, *FILES).collect()}
    groups = dict(token_alignment.token_groups(docs, *FILES).collect())
    expected = plain(texts)
    assert groups == {i: e[-1] for i, e in enumerate(expected)}
    assert rows == {i: (*e[:-1], hashlib.sha256(e[-1].encode()).hexdigest() if e[-1] else "") for i, e in enumerate(expected)}
    assert any(e[0] == 0 for e in expected[2:]) and any(0 < e[4] < e[3] for e in expected)


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two"), (None, None)], "doc_id long, text string")
    rows = [tuple(r) for r in token_alignment.token_alignment(docs, *FILES).collect()]
    counted = plain(["one two"] * 3)[0]
    digest = hashlib.sha256(counted[-1].encode()).hexdigest()
    assert sorted(rows, key=str) == sorted([*((i, *counted[:-1], digest) for i in (None, 3, 3)), (None, 0, 0, 0, 0, 0, 0, "")], key=str)
    assert token_alignment.token_alignment(docs.limit(0), *FILES).collect() == []
    assert token_alignment.token_alignment(docs.where("text IS NULL"), *FILES).count() == 1


def test_very_long_white_space():
    tokens = token_alignment.ByteTokens(FILES[0])
    ids = tokens.encode(" " * 1_200_000 + "end")
    assert b"".join(map(tokens.bytes.__getitem__, ids.tolist())) == b" " * 1_200_000 + b"end"
