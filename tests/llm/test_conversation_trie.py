"""The conversation trie and subtree sums against plain ones. All chat turns and trees are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickerlake.llm.conversation_trie import build_trie
from tickerlake.llm.forest_totals import centroid_totals, subtree_totals


def plain_totals(parent, values):
    """Parents stand before their children."""
    totals = np.array(values)
    for i in reversed(range(len(parent))):
        if parent[i] >= 0:
            totals[parent[i]] += totals[i]
    return totals


def made_up_forest(rng, n, reach):
    """Each node hangs below one of the ``reach`` nodes before it; some are roots."""
    return np.array([int(rng.integers(max(-1, i - reach), i)) if i else -1 for i in range(n)])


@pytest.mark.parametrize("reach", [1, 2, 5, 1000])
def test_centroid_totals(reach):
    rng = np.random.default_rng(reach)
    for _ in range(60):
        n = int(rng.integers(1, 80))
        parent = made_up_forest(rng, n, reach)
        values, own = rng.integers(0, 9, (n, 2)), rng.integers(1, 4, n)
        mixed = rng.permutation(n)
        moved = np.where(parent[mixed] < 0, -1, np.argsort(mixed)[parent[mixed]])
        found = centroid_totals(moved, plain_totals(parent, own)[mixed], values[mixed])
        assert (found == plain_totals(parent, values)[mixed]).all()


@pytest.mark.parametrize("reach", [2, 500])
def test_forests_larger_than_a_task(spark, reach):
    rng = np.random.default_rng(reach)
    n = 300
    parent, values = made_up_forest(rng, n, reach), rng.integers(0, 9, n)
    mass = plain_totals(parent, np.ones(n, int))
    rows = [(i, int(p) if p >= 0 else None, int(m), int(v)) for i, (p, m, v) in enumerate(zip(parent, mass, values))]
    forest = spark.createDataFrame(rows, "node long, parent long, mass long, v long")
    found = {r["node"]: r["v"] for r in subtree_totals(forest, ["v"], block=80).collect()}
    assert found == dict(enumerate(plain_totals(parent, values).tolist()))


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    below = {node: [m for m in members if m[: len(node)] == node] for node in members}
    saved = {node: (len(m) - 1) * len((node[-1][1] if node else "").split()) for node, m in members.items()}
    for node, m in members.items():
        ends = sorted(c for c in m if len(conversations[c]) == len(node))
        children = [b for b in below[node] if len(b) == len(node) + 1]
        leaves = sum(len(below[b]) == 1 for b in below[node])
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        yield min(m), len(node), above, len(m), len(children), leaves, sum(saved[b] for b in below[node]), digest


def test_trie(spark):
    rng = random.Random(3)
    turns = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("", "what  is\nthis")]
    conversations = {c * 3_000 - 9: tuple(rng.choices(turns, k=rng.randrange(5))) for c in range(80)}
    conversations[10**12] = tuple(turns[i % 3] for i in range(60))
    rows = []
    for conv_id, own in conversations.items():
        for number, (role, text) in enumerate(own):
            rows.append((conv_id, number or None, role or None, text or None, "x"))
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "x", "x")], "conv_id long, turn int, role string, text string, words string")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert Counter(map(tuple, build_trie(table, every, block=25).collect())) == Counter(plain_trie(conversations))


def test_repeated_turns_and_no_turns(spark):
    table = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "a"), (2, 5, "user", "a")], "conv_id long, turn int, role string, text string")
    found = [(r["conv_id"], r["depth"], r["n_convs"], r["saved_words"]) for r in build_trie(table).collect()]
    assert sorted(found) == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)]
    assert build_trie(table.limit(0)).count() == 0
