"""Fingerprint groups against brute force, on small made-up rows that include odd ones."""

import random
import re

import numpy as np
import pytest
import xxhash

from gridtrail.llm import fingerprint_groups as fg

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def brute_print(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0


def brute_components(prints, differ=2):
    """The smallest position that each position is connected with."""
    group = list(range(len(prints)))
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= differ and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    words = [draw.choice("abcdef") + draw.choice(["É", "漢", "", "THE", "x"]) + str(i) for i in range(300)]
    rows = [None, "", " \n\t", "one", "Two words", "two WORDS", "a b c", "a b\x1cc d", "same same same same same"]
    for i in range(60):
        base = draw.choices(words, k=draw.choice([5, 60, 400]))
        rows += [" ".join(base), " \n ".join(base)]
        for _ in range(i % 4):
            near = list(base)
            near[draw.randrange(len(near))] = "changed"
            rows.append(" ".join(near))
    return [*rows, " ".join(draw.choices(words, k=70_000))]


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i + 10, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, print string, shard int").repartition(4)
    rows = {r["doc_id"]: r for r in fg.fingerprint_groups(docs).collect()}
    prints = [brute_print(t) for t in texts]
    assert [rows[i + 10]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    components = brute_components(prints)
    assert [rows[i + 10]["component_id"] for i in range(len(texts))] == [c + 10 for c in components]
    assert len(set(components)) < len(set(prints)), "some groups must hold different fingerprints"


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "something else entirely")], "doc_id long, text string")
    rows = sorted(((r["doc_id"], r["component_id"]) for r in fg.fingerprint_groups(docs).collect()), key=str)
    assert rows == sorted([(None, 7), (7, 7), (7, 7), (None, None)], key=str)
    assert fg.fingerprint_groups(docs.limit(0)).collect() == []


def chains(seed, n, links):
    """Random fingerprints, and chains of others that differ from the one before in one or two bits."""
    draw = np.random.default_rng(seed)
    prints = draw.integers(0, 1 << 63, n).astype(np.uint64)
    for _ in range(links):
        flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 63, 2).astype(np.uint64))
        prints = np.append(prints, prints[-draw.integers(1, 30)] ^ flips)
    return np.unique(prints)


def test_tree_finds_what_all_pairs_find():
    prints = chains(1, 3000, 500)
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, 1))
    expected = fg.smallest_linked(len(prints), a, b)
    x, y = fg.close_prints(prints, 2)
    assert (fg.smallest_linked(len(prints), np.searchsorted(prints, x), np.searchsorted(prints, y)) == expected).all()
    assert len(x) == len(prints) - len(np.unique(expected)), "links must be no more than it takes to connect each group"


def test_close_prints_share_a_shard():
    prints = chains(2, 2000, 400)
    tree = fg.Shards(prints[::7], 12, 2)
    shards = {}
    for shard, part in tree.deal(prints):
        for p in part.tolist():
            shards.setdefault(p, set()).add(shard)
    assert len(set.union(*shards.values())) >= 8
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, 1))
    assert len(a) and all(shards[int(prints[i])] & shards[int(prints[j])] for i, j in zip(a, b))


def test_a_dense_group_gives_a_star():
    # All fingerprints within two bits of one: every pair of them differs in at most four bits.
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    ball = np.unique((bits[:, None] ^ bits[None, :]).ravel() ^ np.uint64(0x1234567890ABCDEF))
    a, b = fg.close_prints(ball, 2)
    assert len(a) == len(ball) - 1 and set(b.tolist()) == {int(ball.min())}
