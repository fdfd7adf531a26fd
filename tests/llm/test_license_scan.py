"""License notices against a search of every block and phrase. All texts are made up for the tests."""

import math
import random
import re

from tickerlake.llm.license_scan import PHRASES, find_licenses


def words_of(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, phrases, threshold, slack):
    words, places, labels, score = words_of(text), [], set(), 0.0
    for at in range(len(words)):
        for phrase, label in phrases.items():
            p = phrase.split(" ")
            if words[at : at + len(p)] == p:
                places.append((at, label))
            share = len(set(p) & set(words[at : at + len(p) + slack])) / len(set(p))
            if share * len(set(p)) >= math.ceil(threshold * len(set(p))):
                labels.add(label)
                score = max(score, share)
    return len(words), sorted(places), sorted(labels), score


def found_by(rows, **options):
    return {
        r["doc_id"]: (r["n_words"], [tuple(p) for p in r["places"]], r["labels"], r["score"])
        for r in find_licenses(rows, **options).collect()
    }


def test_every_block_is_found(spark):
    rng = random.Random(1)
    vocabulary = ["gnu", "General", "public", "LICENSE", "license", "apache", "mit", "cc", "by", "x", "ä,", "3."]
    texts = dict(enumerate(" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(300)))
    rows = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    for threshold, slack in ((0.75, 1), (0.5, 3), (1.0, 0)):
        expected = {i: plain_search(t, PHRASES, threshold, slack) for i, t in texts.items()}
        assert found_by(rows, threshold=threshold, slack=slack) == expected


def test_phrases_with_common_words(spark):
    phrases = {"a b a c": "one", "b c d e f": "two", "z": "three"}
    rng = random.Random(2)
    texts = dict(enumerate(" ".join(rng.choices("aaaabbbccdef", k=12)) for _ in range(200)))
    rows = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    assert found_by(rows, phrases=phrases, threshold=0.6) == {i: plain_search(t, phrases, 0.6, 1) for i, t in texts.items()}


def test_odd_rows(spark):
    long_text = "word " * 50_000 + "Released under the MIT License. " + "MIT-License " * 2000
    rows = [(1, None, "a"), (1, "", None), (None, "The Apache\nLicense", "b"), (None, "The Apache\nLicense", "b"), (2, long_text, "c")]
    table = spark.createDataFrame(rows, "doc_id int, text string, score string")
    found = find_licenses(table)
    assert found.columns == ["doc_id", "n_words", "places", "labels", "score"]
    got = sorted(((r["doc_id"] or 0, r["n_words"], len(r["places"]), r["score"]) for r in found.collect()))
    assert got == [(0, 3, 1, 1.0), (0, 3, 1, 1.0), (1, 0, 0, 0.0), (1, 0, 0, 0.0), (2, 54_005, 2001, 1.0)]
    assert find_licenses(table.limit(0)).count() == 0
    assert find_licenses(table.select("text")).count() == 5
