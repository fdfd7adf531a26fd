"""Operators with exact results, against plain computations on small made-up rows."""

import math
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tickerlake.llm import byte_bpe, fingerprints, mixing, sharding, url_filter, vector_search

TEXTS = ["", None, "It's  a\n\n test 123", "日本語 🎉 \x00", "x" * 20_000, " " * 50, "It's  a\n\n test 123"]


def test_tokens_equal_tiktoken(spark):
    path = byte_bpe.default_rank_file()
    ranks = {token: rank for rank, token in enumerate(byte_bpe.load_tokens(path))}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, n_tokens int")
    for row in byte_bpe.encode_documents(rows, path).collect():
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert ids == plain.encode_ordinary(TEXTS[row["doc_id"]] or "") and len(ids) == row["n_tokens"]
        assert plain.decode(ids) == (TEXTS[row["doc_id"]] or "")


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow", "a.b/": "block"}
    expected = {
        "https://www.Example.NET/en/1?x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/english": ("example.net", "/english", "net/", "block"),
        "http://xnet/": ("xnet", "/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "x.org/fr/": ("", "", None, "allow"),
        "a://q.org?u=://y.net/": ("q.org", "", None, "allow"),
        "a://a.b/#x": ("a.b", "/", "a.b/", "block"),
        "a://" + "n." * 5000 + "net/" + "p" * 9999: ("n." * 5000 + "net", "/" + "p" * 9999, "net/", "block"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "h") for i, u in enumerate(expected)], "page_id int, url string, host string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(rows, rules).collect()}
    assert found == dict(enumerate(expected.values()))
    assert {r["verdict"] for r in url_filter.judge_urls(rows, {}).collect()} == {"allow"}
    assert url_filter.judge_urls(rows.limit(0), rules).count() == 0


def test_equal_digests_are_told_apart(tmp_path):
    (tmp_path / "index").write_bytes(url_filter.pack_rules({"a/": "block", "b/": "allow"}, digest=lambda rule: 7))
    index = url_filter.RuleArray(str(tmp_path / "index"))
    probes = ["b/", "c/", "a/"]
    found = list(index.find(np.full(3, 7, np.uint64), lambda i: probes[i]))
    assert [(probes[i], index.rule(n), index.verdict(n)) for i, n in found] == [("b/", "b/", "allow"), ("a/", "a/", "block")]


def test_fingerprints_find_a_moved_passage(spark):
    rng = np.random.default_rng(0)
    text = lambda n: "".join(rng.choice(list("abcde fgh"), n))
    passage = text(6000)
    rows = [text(3000) + passage, text(517) + passage + text(2000), text(9000), None, "", "aa", "a" * 90_000]
    found = fingerprints.fingerprints([r or "" for r in rows])
    like = fingerprints.likeness_of
    assert like(found[:1], found[1:2])[0] > 0.3 and like(found[:1], found[2:3])[0] < 0.1
    assert like(found[3:4], found[4:5])[0] == 1 and like(found[4:5], found[5:6])[0] == 0
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, text string")
    hexed = [r["fingerprint"] for r in fingerprints.add_fingerprint(frame).orderBy("id").collect()]
    assert hexed == [f.tobytes().hex() for f in found]
    pairs = spark.createDataFrame([(i, r, rows[0], r, "old") for i, r in enumerate(rows)], "id int, a string, b string, c string, a_fingerprint string")
    compared = fingerprints.compare_texts(pairs, "a", ["b", "c"])
    assert compared.columns == ["id", "a_fingerprint", "b_fingerprint", "c_fingerprint", "b_likeness", "c_likeness"]
    for r in compared.collect():
        i = r["id"]
        assert r["a_fingerprint"] == r["c_fingerprint"] == hexed[i] and r["b_fingerprint"] == hexed[0]
        assert (r["b_likeness"], r["c_likeness"]) == (like(found[i : i + 1], found[:1])[0], 1)


@pytest.mark.parametrize("rate", [0.0, 0.3, 4.0, 900.0])
def test_poisson_counts(spark, rate):
    from pyspark.sql import functions as F

    rows = spark.range(4000).select(mixing.hashed_uniform(1, "id").alias("u"), F.lit(rate).alias("rate"))
    counts = [r[0] for r in rows.select(mixing.poisson_count(F.col("rate"), F.col("u"))).collect()]
    assert abs(np.mean(counts) - rate) <= 5 * math.sqrt(rate / 4000)
    assert abs(np.var(counts) - rate) <= 0.15 * rate


def test_mixture_follows_the_weights(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else ("small" if i % 20 else None), 1) for i in range(8000)] + [(None, None, "big", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int")
    weights = mixing.weights_frame(frame, {"big": 1.0, "small": 1.0})
    found = mixing.mix_sources(frame, weights).collect()
    count = Counter(r["source"] for r in found)
    assert None not in count and all(abs(n - 4000) < 400 for n in count.values())
    again = mixing.mix_sources(frame.repartition(7), weights).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert mixing.mix_sources(frame.limit(0), weights).count() == 0


def test_shards_hold_each_source_in_proportion(spark):
    rows = [(i, "é" * (i % 5) if i % 7 else None, ["a", "b", None][min(i % 6, 2)], 0) for i in range(1003)] + [(5, "x", "a", 0)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, rank int")
    found = sharding.shard_rows(frame, 16).collect()
    counts = Counter(r["shard"] for r in found)
    assert len(found) == 1005 and set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))
    for source, total in Counter(r["source"] for r in found).items():
        shares = Counter(r["shard"] for r in found if r["source"] == source)
        assert all(abs(shares[s] - total / 16) <= 2 for s in range(16))
    assert sharding.shard_rows(frame.limit(0), 16).count() == 0
    assert [tuple(r)[4:] for r in sharding.shard_rows(frame.limit(1), 16).collect()] == [(0, 0)]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 70)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 9)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[100:200] = vectors[7]  # equal scores
    rows = [(int(i), [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (910, [1.0, None], 0), (920, [float("nan")], 0), (None, [1.0], 0), (930, [float("inf")], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != query)[:5]
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = vector_search.search_top_k(frame, frame.where("vec_id % 10 = 0"), k=5)
    assert set(map(tuple, found.collect())) == expected
    few = frame.where("vec_id < 3")
    assert vector_search.search_top_k(few, few, k=5).count() == 6
    assert vector_search.search_top_k(few.limit(0), few, k=5).count() == 0


def test_search_in_sparse_long_and_zero_vectors():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (2000, 40)) * 2 ** rng.integers(0, 20, (2000, 40)) * (rng.random((2000, 40)) < 0.2)
    vectors[::7] = 0
    ids = rng.permutation(2000)
    for rows in (vectors, vectors * 0):
        index = vector_search.ImpactIndex(ids, rows)
        for query, (found, scores) in enumerate(index.search(rows[:150], 5, ids[:150])):
            every = rows @ rows[query]
            best = [i for i in np.lexsort((ids, -every)) if i != query][:5]
            assert found.tolist() == ids[best].tolist() and scores.tolist() == every[best].tolist()
