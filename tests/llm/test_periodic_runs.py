"""Periodic runs against a comparison of all words at every distance. All texts are made up for the tests."""

import random

import numpy as np

from tickerlake.llm.periodic_runs import add_runs, find_runs


def plain_runs(words, least_length=6, least_repeats=4):
    found = {}
    for period in range(1, len(words)):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(least_length, least_repeats * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_all_short_texts_of_few_words():
    rng = np.random.default_rng(0)
    for _ in range(400):
        texts = [rng.integers(0, rng.integers(1, 4), rng.integers(0, 40)) for _ in range(3)]
        first = np.cumsum([0, *map(len, texts)])
        for limits in ((6, 4), (2, 2)):
            found = find_runs(np.concatenate(texts), np.repeat(range(3), np.diff(first)), *limits)
            expected = [(a + s, n, p) for s, text in zip(first, texts) for a, n, p in plain_runs(list(text), *limits)]
            assert list(map(tuple, found.tolist())) == expected


def test_texts_in_a_table(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(100)]
    texts += [None, "", " \t\n", "no space " * 9, "é\x0bé " * 4, texts[0], "x y z " * 30_000]
    rows = [(i // 2, "old", t) for i, t in enumerate(texts)]
    found = add_runs(spark.createDataFrame(rows, "id int, runs string, text string"))
    assert found.columns == ["id", "runs", "collapsed"]
    expected = []
    for i, _, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 1000 else [(0, 90_000, 3)]
        expected.append((i, runs, collapsed(words, runs)))
    order = lambda row: (row[0], row[2], row[1])
    assert sorted(((r["id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()), key=order) == sorted(expected, key=order)
    assert add_runs(found.limit(0).selectExpr("id", "collapsed as text")).count() == 0
