"""Classifiers on made-up words: accuracy on held-out texts and odd rows."""

import random

import numpy as np

from tickerlake.llm import labelled, quality, toxicity
from tickerlake.llm.word_hashes import word_hashes


def made_texts(spark, n=600):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefg", k=rng.randint(2, 5)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 80))]
        toxic, good = i % 3 == 0, i % 4 != 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["vileword", "badname"])
        if not good:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), "xx" if i % 2 else None, int(good), int(toxic)))
    rows += [(n, None, "xx", None, None), (n + 1, "", "xx", 1, 0), (n + 2, "z" * 200_000, "xx", 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def test_word_hashes_depend_on_the_word_alone():
    words = word_hashes("one two, one\u3000Zwei ###two")
    assert len(words) == 7 and words[0] == words[3] and words[1] == words[6] and len({*words.tolist()}) == 5
    assert len(word_hashes("one two, one", True)) == 3 and len(word_hashes("")) == len(word_hashes("  ")) == 0
    long = "word " * 40_000
    assert len({*word_hashes(long).tolist()}) == 1


def test_quality(spark):
    rows = made_texts(spark)
    labels = rows.select("doc_id", "quality")
    model = quality.train_quality(rows.select("doc_id", "text"), labels.where("doc_id % 5 > 0"))
    scored = quality.score_quality(rows, model)
    assert scored.columns == ["doc_id", "lang", "quality", "toxic", "score"] and scored.count() == rows.count()
    right = [(r["score"] >= 0.5) == r["quality"] for r in scored.where("doc_id % 5 = 0 and doc_id < 600").collect()]
    assert np.mean(right) > 0.95
    assert quality.score_quality(rows.limit(0), model).count() == 0


def test_toxicity(spark):
    rows = made_texts(spark)
    labels = rows.select("doc_id", "toxic")
    model = toxicity.train_toxicity(rows.select("doc_id", "text"), labels.where("doc_id % 5 > 0"))
    scored = toxicity.score_toxicity(rows, model)
    thresholds = toxicity.calibrate_thresholds(scored)
    assert set(thresholds) == {"xx"}
    found = toxicity.flag(scored, thresholds).where("doc_id % 5 = 0 and doc_id < 600").collect()
    assert np.mean([r["flagged"] == r["toxic"] for r in found]) > 0.95
    assert 0 <= min(r["score"] for r in scored.collect()) and scored.count() == rows.count()


def test_long_texts_score_like_one_convolution():
    rng = np.random.default_rng(4)
    words = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    slots = np.zeros(1 << toxicity.BITS, np.int32)
    slots[toxicity.buckets(words[:40], toxicity.BITS)] = np.arange(1, 41)
    responses = rng.normal(size=(sum(toxicity.WIDTHS), 41, 6)).astype(np.float32)
    responses[:, 0] = 0
    biases, output = rng.normal(0, 0.1, (len(toxicity.WIDTHS), 6)), rng.normal(0, 0.2, len(toxicity.WIDTHS) * 6)
    model = toxicity.ToxicityModel(slots, responses, biases, output, 0.1)
    for n in (0, 1, 2, 50, toxicity.PIECE - 2, toxicity.PIECE, toxicity.PIECE + 1, 20_000):
        text = words[np.where(rng.random(n) < 0.02, rng.integers(0, 40, n), rng.integers(40, 300, n))]
        at = np.concatenate([[0, 0], slots[toxicity.buckets(text, toxicity.BITS)], [0, 0]])
        pooled, first = [], 0
        for k, width in enumerate(toxicity.WIDTHS):
            windows = sum(responses[first + o][at[o : len(at) - width + 1 + o]] for o in range(width)) + biases[k]
            pooled.append(np.maximum(windows.max(axis=0), 0))
            first += width
        expected = 1 / (1 + np.exp(-(np.concatenate(pooled) @ output + 0.1)))
        assert abs(model.score(text) - expected) < 1e-6


def test_a_column_named_like_the_score_is_replaced(spark):
    rows = made_texts(spark, 5).withColumnRenamed("lang", "score")
    model = quality.train_quality(rows, rows.select("doc_id", "quality"))
    scored = quality.score_quality(rows, model)
    assert scored.columns == ["doc_id", "quality", "toxic", "score"]
    assert all(0 <= r["score"] <= 1 for r in scored.select("score").collect())


def test_models_without_labels(spark):
    rows = made_texts(spark, 5)
    none = rows.limit(0)
    for train in (quality.train_quality, toxicity.train_toxicity):
        assert 0 <= train(rows, none).score(word_hashes("some words")) <= 1


def test_samples_are_bounded_by_bytes(spark, monkeypatch):
    documents = spark.createDataFrame([(i, "some words here now") for i in range(50)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, quality int")
    every, _ = labelled.collect_sample(documents, marks, "quality", 1000)
    assert len(every) == 50
    monkeypatch.setattr(labelled, "MAX_BYTES", 10 * every[0].nbytes)
    texts, found = labelled.collect_sample(documents, marks, "quality", 1000)
    assert len(texts) == len(found) == 10
