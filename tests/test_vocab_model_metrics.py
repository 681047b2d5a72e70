from collections import Counter

from pyspark.sql import functions as F

from gridtrail.operators import context_model, metrics, sampling, vocab
from gridtrail.plans import pipelines as P


def _tokens(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in rows], "trip_id bigint, tokens array<string>")


def test_vocabulary_encode_decode(spark):
    tokens = _tokens(spark, [(1, ["a", "a", "b"]), (2, ["a", "c", "b"])])
    v = P.sentence_vocabulary(tokens)
    ids = {r["token"]: r["token_id"] for r in v.collect()}
    assert ids == {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "[MASK]": 4, "a": 5, "b": 6, "c": 7}
    probe = _tokens(spark, [(10, ["a", "c", "z"]), (11, ["a", "[MASK]", "b"]), (12, [])])
    enc = {r["trip_id"]: r["input_ids"] for r in vocab.encode_tokens(probe, v).collect()}
    assert enc == {10: [5, 7, 1], 11: [5, 4, 6], 12: []}
    ids_df = spark.createDataFrame([(1, [6, 99])], "trip_id bigint, input_ids array<int>")
    dec = vocab.decode_tokens(ids_df, v).first()["tokens"]
    assert dec == ["b", "[UNK]"]


def test_vocabulary_order_is_dense_and_binary(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("Z", 3), ("é", 5), ("x", 1)], "token string, n bigint")
    v = vocab.build_vocabulary(counts).orderBy("token_id").collect()
    assert [r["token"] for r in v[5:]] == ["é", "Z", "a", "b", "x"]
    assert [r["token_id"] for r in v] == list(range(10))


def test_extend_vocabulary_keeps_ids(spark):
    old = vocab.build_vocabulary(spark.createDataFrame([("a", 2), ("b", 1)], "token string, n bigint"))
    counts = spark.createDataFrame([("a", 9), ("b", 1), ("c", 4), ("d", 4)], "token string, n bigint")
    ext = {r["token"]: (r["token_id"], r["is_new"]) for r in vocab.extend_vocabulary(old, counts).collect()}
    assert ext["a"] == (5, False) and ext["b"] == (6, False)
    assert ext["c"] == (7, True) and ext["d"] == (8, True)


def test_fill_mask_example(spark):
    tokens = _tokens(spark, [(1, ["a", "a", "b"]), (2, ["a", "c", "b"])])
    v = P.sentence_vocabulary(tokens)
    model = context_model.fit_context_model(vocab.encode_tokens(tokens, v))
    masks = spark.createDataFrame([(9, ["a", "[MASK]", "b"], 1, "a")], "trip_id bigint, masked array<string>, mask_pos int, label string")
    out = context_model.fill_mask(P.encoded_masks(masks, v), model, v).orderBy("rank").collect()
    assert [(r["token"], r["level"]) for r in out[:3]] == [("a", 0), ("c", 0), ("b", 1)]
    assert out[0]["score"] == 0.5 and out[1]["score"] == 0.5


def _brute_force_counts(seqs, max_gap):
    counts = Counter()
    for ids in seqs:
        ext = [2] + ids + [3]
        n = len(ids)
        for i in range(1, n + 1):
            t = ext[i]
            counts[(3, -1, -1, -1, -1, t)] += 1
            for dl in range(1, max_gap + 1):
                if i - dl >= 0:
                    counts[(1, ext[i - dl], dl, -1, -1, t)] += 1
                if i + dl <= n + 1:
                    counts[(2, -1, -1, ext[i + dl], dl, t)] += 1
                for dr in range(1, max_gap + 1):
                    if dl + dr - 1 <= max_gap and i - dl >= 0 and i + dr <= n + 1:
                        counts[(0, ext[i - dl], dl, ext[i + dr], dr, t)] += 1
    return counts


def test_fit_matches_brute_force(spark):
    seqs = [[5, 6, 6, 7], [7], [5, 5, 5, 5, 5, 8, 9], [6, 7, 8]]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "trip_id bigint, input_ids array<int>")
    for g in (1, 3):
        got = {tuple(r[:6]): r["n"] for r in context_model.fit_context_model(df, g).collect()}
        assert got == dict(_brute_force_counts(seqs, g))


def test_metrics_example(spark):
    pairs = spark.createDataFrame([(5, 5), (5, 5), (5, 6), (5, 6), (6, 6), (6, 8), (7, 5)], "label_id int, predicted_id int")
    m = metrics.evaluation_metrics(metrics.class_counts(pairs)).first()
    assert m["n_test"] == 7
    assert round(m["accuracy"], 6) == 0.428571 == round(m["weighted_recall"], 6)
    assert round(m["weighted_precision"], 6) == 0.476190
    assert round(m["weighted_f1"], 6) == 0.440816


def test_mask_laws(spark):
    long = [f"t{i % 37}" for i in range(520)]
    tokens = _tokens(spark, [(1, ["a"]), (2, long[:500]), (3, long[:501]), (4, long)])
    masks = {r["trip_id"]: r for r in sampling.mask_one_cell(tokens).collect()}
    assert masks[1]["masked"] == ["[MASK]"] and masks[1]["label"] == "a"
    for t in (2, 3, 4):
        m = masks[t]
        assert len(m["masked"]) == 500 and m["masked"].count("[MASK]") == 1
        assert m["masked"][m["mask_pos"]] == "[MASK]" and long[m["mask_pos"]] == m["label"]


def test_split_is_complete_and_partition_free(spark):
    ids = spark.range(0, 2000).select(F.col("id").alias("trip_id"), F.array(F.lit("a")).alias("tokens"))
    a = {r["trip_id"]: r["split"] for r in sampling.split_trips(ids).collect()}
    b = {r["trip_id"]: r["split"] for r in sampling.split_trips(ids.repartition(3)).collect()}
    assert a == b and len(a) == 2000
    c = Counter(a.values())
    assert c["test"] == 20 and c["eval"] == 80 and c["train"] == 1900


def test_mlm_and_padding(spark):
    ex = spark.range(0, 400).select(F.col("id").alias("trip_id"), F.sequence(F.lit(5), F.lit(5) + F.col("id") % 40).cast("array<int>").alias("input_ids"))
    masked = sampling.mlm_mask(ex, vocab_size=100).collect()
    sel = sum(1 for r in masked for x in r["labels"] if x != -100)
    total = sum(len(r["labels"]) for r in masked)
    assert 0.12 < sel / total < 0.18
    padded = sampling.pad_batches(sampling.mlm_mask(ex, vocab_size=100)).collect()
    by_batch = {}
    for r in padded:
        by_batch.setdefault(r["batch_id"], []).append(r)
    assert max(len(v) for v in by_batch.values()) == 32
    for rows in by_batch.values():
        lengths = {len(r["input_ids"]) for r in rows} | {len(r["labels"]) for r in rows} | {len(r["attention_mask"]) for r in rows}
        assert len(lengths) == 1


def test_encode_keeps_rows_with_repeated_keys(spark):
    v = P.sentence_vocabulary(_tokens(spark, [(1, ["a", "b", "c"])]))
    rows = _tokens(spark, [(7, ["a", "b"]), (7, ["c"]), (7, ["a", "b"]), (8, [])])
    got = sorted((r["trip_id"], tuple(r["input_ids"])) for r in vocab.encode_tokens(rows, v).collect())
    assert got == [(7, (5, 6)), (7, (5, 6)), (7, (7,)), (8, ())]
    back = sorted((r["trip_id"], tuple(r["tokens"])) for r in vocab.decode_tokens(vocab.encode_tokens(rows, v), v).collect())
    assert back == [(7, ("a", "b")), (7, ("a", "b")), (7, ("c",)), (8, ())]
