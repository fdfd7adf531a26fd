"""Generic operators: distributed numbering, latest-per-key, SCD2 properties."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.fixtures import raw_frame, row
from tickerlake.operators.latest import latest_per_key
from tickerlake.operators.numbering import number_rows


def _numbered(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_distributed_numbering_equals_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holding about a third of the rows, a NULL group and repeated keys.
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rng.randint(0, 40)}")
        rows.append((g, rng.randint(0, 200), rng.random() if i % 11 else None, i))
    df = spark.createDataFrame(rows, "g string, k int, v double, id int").repartition(6)
    order = [F.col("k").asc_nulls_last(), F.col("v").desc_nulls_last(), F.col("id").asc()]
    plain = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    spread = number_rows(df, order, ["g"])
    assert _numbered(plain) == _numbered(spread)
    check = spread.groupBy("g").agg(F.count("*").alias("n"), F.max("position").alias("m"), F.countDistinct("position").alias("d"))
    assert all(r["n"] == r["m"] == r["d"] for r in check.collect())


def test_distributed_numbering_without_groups(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000)
    out = number_rows(df, [F.col("k").asc()])
    assert all(r["k"] + 1 == r["position"] for r in out.collect())


def test_latest_per_key_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 5), rng.choice([None, "x", "y", "é"]), rng.choice([None, 1.0, float("nan")])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, t int, s string, v double")
    got = latest_per_key(df, ["k"], ["t"], ["s", "v"])
    w = Window.partitionBy("k").orderBy(F.col("t").desc_nulls_last(), F.col("s").desc_nulls_last(), F.col("v").desc_nulls_last())
    want = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    norm = lambda rs: sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rs), key=repr)
    assert norm(got.select("k", "t", "s", "v").collect()) == norm(want.select("k", "t", "s", "v").collect())


def _history_rows(spark, seed):
    rng = random.Random(seed)
    rows = []
    for coin in ["a", "b", "c", None]:
        for day in range(1, 29):
            if rng.random() < 0.3:
                continue
            for hour in sorted(rng.sample(range(24), rng.randint(1, 3))):
                rank = rng.choice([None, 1, 2, 3])
                rows.append(row(coin, f"2024-02-{day:02d}T{hour:02d}:00:00Z", rank=rank))
    return raw_frame(spark, rows)
