"""Saved tables after a restart, late days, prompt pages and exact text formats."""

import json

import pytest
from pyspark.sql import functions as F

from tests.fixtures import raw_frame, row
from tickerlake.functions.formatting import iso_utc
from tickerlake.plans import commentary, refresh
from tickerlake.sources.tables import Warehouse
from tickerlake.streaming import jobs as streaming
from tickerlake.streaming import sources


def ranks(spark, days):
    """Raw rows of two coins with the given rank on each day of January."""
    return raw_frame(spark, [row(c, f"2024-01-{day:02}T10:00:00Z", rank=r) for c in "ab" for day, r in days.items()])


def test_summary_view(spark, scratch_dir):
    raw = raw_frame(
        spark,
        [
            row("a", "2024-01-01T10:00:00Z", rank=5, name="Old"),
            row("a", "2024-01-02T10:00:00Z", rank=4, name="New"),
            row("b", "2024-01-01T10:00:00Z", rank=1),
        ],
    )
    warehouse = Warehouse(spark, scratch_dir, "summary_view")
    refresh.refresh_model(warehouse, raw)
    found = spark.table(warehouse.qualified("vw_daily_summary")).orderBy("coin_name").collect()
    assert [(r["coin_name"], r["market_cap_rank"], str(r["rank_changed_on"]), r["previous_rank"]) for r in found] == [
        ("New", 4, "2024-01-02", None),
        ("Old", 4, "2024-01-02", 4),
    ]


def test_every_coin_is_on_one_page(spark):
    raw = raw_frame(spark, [row(f"c{i:03}", "2024-01-01T10:00:00Z", rank=i) for i in range(250)])
    pages = commentary.commentary_prompts(raw).orderBy("page").collect()
    listed = [line.split(" | ")[0] for p in pages for line in p["prompt"].split("\n")[3:]]
    assert [p["page"] for p in pages] == [1, 2, 3] and listed == [f"Name c{i:03}" for i in range(250)]


def test_prompt_numbers(spark):
    numbers = [(2.5, "2.50"), (0.125, "0.12"), (0.375, "0.38"), (-0.001, "-0.00"), (1234567.0, "1234567.00"), (None, "n/a"), (float("nan"), "n/a"), (float("inf"), "n/a")]
    frame = spark.createDataFrame([(x,) for x, _ in numbers], "x double")
    assert [r[0] for r in frame.select(commentary._number("x", 2)).collect()] == [text for _, text in numbers]


def test_iso_text_in_the_repeated_hour(spark):
    seconds = [1_730_611_800, 1_730_615_400, -1]  # 05:30 and 06:30 UTC, both 01:30 in New York
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.createDataFrame([(s,) for s in seconds], "s long").select(iso_utc(F.timestamp_seconds("s")))
        assert [r[0] for r in frame.collect()] == [
            "2024-11-03T05:30:00.000000+00:00",
            "2024-11-03T06:30:00.000000+00:00",
            "1969-12-31T23:59:59.000000+00:00",
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_stream_reads_a_file_and_a_folder_of_files(spark, scratch_dir):
    raw = ranks(spark, {1: 1, 2: 2})
    raw.repartition(3).write.parquet(f"{scratch_dir}/price_snapshots.parquet")
    warehouse = Warehouse(spark, f"{scratch_dir}/saved", "stream_folder")
    stream = sources.stream_price_snapshots(spark, scratch_dir, "price_snapshots.parquet")
    streaming.daily_fact_stream(stream, warehouse, f"{scratch_dir}/progress")
    assert streaming.daily_fact(warehouse).count() == 4


def test_a_repeated_load_replaces_its_rows(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, "repeated_load")
    first, second = ranks(spark, {1: 1, 2: 2}), ranks(spark, {2: 5})
    for rows, load in [(first, "a"), (second, "b"), (first, "a")]:
        assert refresh.append_snapshots(warehouse, rows, load) == rows.count()
    found = refresh.raw_table(warehouse)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, first.union(second).collect()))
    loads = warehouse.read("loads").select("load_id", "rows_appended").collect()
    assert sorted(map(tuple, loads)) == [("a", 4), ("b", 2)]


class StopsAtSecondRange(Warehouse):
    """Fails, as a lost session would, on the second range of summaries."""

    def put(self, df, table, partition_by):
        if table == "summaries" and self.exists(table):
            raise InterruptedError
        return super().put(df, table, partition_by)
