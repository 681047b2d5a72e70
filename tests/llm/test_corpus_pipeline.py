"""The corpus pipeline on a small made-up corpus, and each of its stages on an empty table."""

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose-like texts, one near copy, one passage in two texts, toxic texts with labels, and junk."""
    folder, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(6)
    words = ["".join(draw.choices("aeioubcdfglmnprst", k=draw.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage, texts = prose(60), [prose(150) for _ in range(60)]
    near = texts[3].split(" ")
    near[70] = "changed"
    texts += [" ".join(near), prose(90) + " " + passage, passage + " " + prose(90), "again and " * 100, "", None]
    toxic = [prose(40) + " vilescum filthrot " + prose(40) for _ in range(40)]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts + toxic)]
    spark.createDataFrame(rows, DOCS).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, 1, int(i >= len(texts))) for i in range(len(rows))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, texts, len(rows)


def test_the_right_documents_stay_with_their_tokens(spark, corpus):
    folder, texts, n = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert kept >= set(range(60)) | {61, 62}, "clean documents stay"
    assert not kept & {60, 63, 64, 65}, "the near copy and junk go"
    assert len(kept & set(range(len(texts), n))) <= 2, "toxic documents go"
    lengths = {}
    for r in rows:
        assert len(r["ids"]) == r["length"]
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
    assert lengths[62] < 0.8 * lengths[61], "the passage stays in the first document only"


def test_stages_accept_an_empty_table(spark, corpus):
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, spark.createDataFrame([], DOCS), corpus[0])
        assert result.count() == 0, name
