"""Fill-in-the-middle texts against a plain version, on small made-up rows that include odd ones."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridtrail.llm import fill_in_middle as fim
from gridtrail.llm.text_arrays import text_bytes

LINE = re.compile(r"[^\n]*\n|[^\n]+")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    shared = "".join(draw.choice(["ab ", "é", "漢字 ", "\n", "😀"]) for _ in range(4000))
    rows = [None, "", "\n", "one", "one\n", "\n\n", "has <P> inside", "ends in <M>", "a <S", "<" * 5 + "\nS>M>", " \r\n\t\n"]
    rows += [shared[: draw.randrange(4000)] + "".join(draw.choices(["x", "\n", "ü"], k=draw.choice([0, 3, 300]))) + shared for _ in range(30)]
    return [*rows, rows[-1], "long line " * 30_000 + "\nend"]


def plain(doc_id, text, marks=("<P>", "<S>", "<M>")):
    """The same cuts and orders with one regular expression over the whole text."""
    units = LINE.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in marks):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    p, s, m = marks
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), s + suffix + p + prefix + m + middle
    return len(units), "psm", len(prefix), len(middle), p + prefix + s + suffix + m + middle


def test_outputs_equal_a_plain_version(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string").repartition(3)
    rows = {r["doc_id"]: r for r in fim.fill_in_middle(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain(i, text or "")
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


def test_texts_come_back_whole(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fim.rearranged_digests(docs).join(docs, "doc_id").select("restored_sha256", F.sha2(F.coalesce("text", F.lit("")), 256).alias("expected"), "output_sha256", "form")
    for r in rows.collect():
        assert r["restored_sha256"] == r["expected"]
        assert (r["form"] == "plain") == (r["output_sha256"] == r["expected"])


def test_share_of_rearranged_texts(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = dict(fim.fill_in_middle(docs, percent=50, suffix_first=0).groupBy("form").count().collect())
    assert set(forms) == {"plain", "psm"} and 150 < forms["plain"] < 250


def test_null_and_repeated_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (5, "a\nb"), (5, "a\nb"), (None, None)], "doc_id long, text string")
    rows = [tuple(r) for r in fim.fill_in_middle(docs).collect()]
    assert sorted(rows, key=str) == sorted([(d, *plain(d, t or "")) for d, t in ((None, "a\nb"), (5, "a\nb"), (5, "a\nb"), (None, None))], key=str)
    assert fim.rearranged_digests(docs.limit(0)).collect() == []


def test_shared_passages_share_chunks():
    draw = random.Random(8)
    passage = "".join(draw.choices("abcdefgh \n", k=50_000))
    data, offsets = text_bytes(pa.array([passage, "", "something else first. " + passage]))
    ends = fim.chunk_ends(data, offsets).tolist()
    chunks = [data[a:b].tobytes() for a, b in zip([0, *ends], ends)]
    assert b"".join(chunks) == data.tobytes() and set(offsets[1:].tolist()) <= set(ends)
    assert len(chunks) - len(set(chunks)) > 0.4 * len(chunks) > 10
