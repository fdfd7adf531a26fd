import random
from itertools import combinations

import numpy as np

from tickerlake.llm import jaccard_join as jj
from tickerlake.llm.components import connected_components


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Class and number of links of each row from every pair of texts."""
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))
    links = [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        a, b = sets[i], sets[j]
        if a == b or len(a & b) * 5 >= 4 * len(a | b):
            links[i] += 1
            links[j] += 1
            root[max(find(i), find(j))] = min(find(i), find(j))
    members = {}
    for i, (key, _) in enumerate(rows):
        members.setdefault(find(i), []).append(key)
    return sorted((key, min(members[find(i)]), links[i]) for i, (key, _) in enumerate(rows))


def made_rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = []
    for size in (60, 20, 3, 1, 1):
        base = [word() for _ in range(rng.randint(30, 150))]
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
            rows.append(" ".join(words))
    shared = " ".join(word() for _ in range(30))
    rows += [shared + " " + " ".join(word() for _ in range(60)) for _ in range(20)]
    rows += [rows[0], rows[0].upper(), None, "", " \n", "one two", "One  Two", "one two three", "x" * 50_000]
    rng.shuffle(rows)
    return [(3 * i, text) for i, text in enumerate(rows)]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_rows()
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, group int, digest string")
    expected = brute_force(rows)
    for block in (1000, 16):
        # The small blocks deal the large group over many tasks.
        monkeypatch.setattr(jj, "BLOCK_TEXTS", block)
        found = jj.join_similar(frame).select("doc_id", "class_id", "links").collect()
        assert sorted(map(tuple, found)) == expected


def test_empty_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    assert sorted(map(tuple, jj.join_similar(frame).collect())) == [(1, 1, 1, 1), (1, 1, 1, 1), (2, 2, 0, 2)]
    assert jj.join_similar(frame.limit(0)).count() == 0


def test_pruning_keeps_pairs_that_can_reach_the_threshold():
    rng = np.random.default_rng(0)
    needed = jj.needed_agreements(32)
    assert 5 < needed < 25
    assert (rng.binomial(32, 0.8, 100_000) < needed).mean() < 1e-3


def test_shared_shingles():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(0, 50)).astype(np.uint64)) for _ in range(40)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    found = jj.shared_shingles(sets)
    off = ~np.eye(40, dtype=bool)
    assert (found[off] == np.array(expected)[off]).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}}
