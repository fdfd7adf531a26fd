"""Saved tables and loads after stops. Responses and load files are made up for the tests."""

import json

import pytest

from tests.fixtures import golden, raw_frame, row, ts
from tickerlake.plans import checks, deliveries, refresh, upkeep
from tickerlake.schemas import MARKET_RESPONSES_SCHEMA, SNAPSHOT_LINES_SCHEMA
from tickerlake.sources.tables import Warehouse
from tickerlake.streaming import jobs as streaming
from tickerlake.streaming import sources


class Stops(Warehouse):
    """Fails, as a lost session would, before it writes to ``table``."""

    def __init__(self, spark, root, namespace, table):
        super().__init__(spark, root, namespace)
        self.table = table

    def append(self, df, table, partition_by=()):
        if table == self.table:
            raise InterruptedError
        return super().append(df, table, partition_by)

    def _switch(self, table, *version):
        if table == self.table:
            raise InterruptedError
        super()._switch(table, *version)


def response(number, coins, landed="2024-01-05T00:00:00Z", asked="2024-01-01T10:00:00Z", status=200):
    body = json.dumps([{"id": c, "current_price": 1.5} for c in coins]) if coins is not None else "{}"
    return number, "host", ts(asked), ts(landed), status, body


def coins_in(warehouse):
    return sorted(r["coin_id"] for r in refresh.raw_table(warehouse).collect())


@pytest.fixture()
def no_markers(spark):
    conf, name = spark._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(name, "false")
    yield
    conf.unset(name)


def test_appending_after_a_restart_keeps_saved_rows(spark, scratch_dir, no_markers):
    for i, coin in enumerate("abc"):
        # Another namespace knows none of the tables, like the catalog of a new process.
        warehouse = Warehouse(spark, scratch_dir, f"restart_{i}")
        refresh.append_snapshots(warehouse, raw_frame(spark, [row(coin, "2024-01-01T10:00:00Z")]), coin)
        assert coins_in(warehouse) == list("abc"[: i + 1])


def test_a_stop_before_the_switch_keeps_the_old_table(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, "switch")
    warehouse.replace(spark.range(3), "numbers")
    reader = warehouse.read("numbers")
    with pytest.raises(InterruptedError):
        Stops(spark, scratch_dir, "switch", "numbers").replace(spark.range(5), "numbers")
    assert reader.count() == warehouse.read("numbers").count() == 3
    # A table may be replaced by rows that are read from it, and may take other columns.
    warehouse.replace(warehouse.read("numbers").selectExpr("id", "id % 2 as odd"), "numbers", ["odd"])
    assert sorted(map(tuple, warehouse.read("numbers").collect())) == [(0, 0), (1, 1), (2, 0)]
    warehouse.replace(warehouse.read("numbers").where("id > 0"), "numbers", ["odd"])
    assert warehouse.read("numbers").count() == Warehouse(spark, scratch_dir, "switched").read("numbers").count() == 2


@pytest.mark.parametrize("table", ["rejected_responses", "loads"])
def test_a_stopped_load_is_completed(spark, scratch_dir, table):
    other = spark.createDataFrame([response(1, "x"), response(2, None)], MARKET_RESPONSES_SCHEMA)
    batch = spark.createDataFrame([response(3, "ab"), response(4, None)], MARKET_RESPONSES_SCHEMA)
    refresh.ingest_responses(Warehouse(spark, scratch_dir, f"whole_{table}"), other, "first")
    with pytest.raises(InterruptedError):
        refresh.ingest_responses(Stops(spark, scratch_dir, f"stopped_{table}", table), batch, "second")
    warehouse = Warehouse(spark, scratch_dir, f"resumed_{table}")
    for _ in range(2):
        assert refresh.ingest_responses(warehouse, batch, "second") == 2
        assert coins_in(warehouse) == ["a", "b", "x"]
        assert sorted(r["response_id"] for r in warehouse.read("rejected_responses").collect()) == [2, 4]


def test_a_new_checkpoint_replaces_nothing(spark, scratch_dir):
    warehouse = Warehouse(spark, f"{scratch_dir}/saved", "new_checkpoint")
    for i, coin in enumerate("ab"):
        landed = f"{scratch_dir}/landed_{i}"
        spark.createDataFrame([response(i, coin)], MARKET_RESPONSES_SCHEMA).write.parquet(landed)
        stream = sources.stream_market_responses(spark, landed)
        for _ in range(2):
            streaming.ingest_responses_stream(stream, warehouse, f"{scratch_dir}/progress_{i}")
    assert coins_in(warehouse) == ["a", "b"]


def deliveries_of(spark, loads, *responses):
    lines = [(load, n, line) for load, texts in loads.items() for n, line in enumerate(texts, 1)]
    return spark.createDataFrame(responses, MARKET_RESPONSES_SCHEMA), spark.createDataFrame(lines, SNAPSHOT_LINES_SCHEMA)


def test_each_delivery_is_loaded_once(spark, scratch_dir):
    late, early = "2024-01-09T00:00:00Z", "2024-01-02T00:00:00Z"
    good = ['{"coin_id": "l"}', " ", '{"coin_id": "m"}']
    first = deliveries_of(
        spark, {7: good, 5: good, 8: ["broken"], 9: [""], 10: [*good, " "]},
        response(1, "ab", late), response(1, "ab", early), response(1, "ab", early), response(2, None), response(3, ""), response(4, "ab"),
    )
    with pytest.raises(InterruptedError):
        deliveries.load_deliveries(Stops(spark, scratch_dir, "deliveries_stopped", "loads"), *first)
    warehouse = Warehouse(spark, scratch_dir, "deliveries")
    assert deliveries.load_deliveries(warehouse, *first) == 8
    log = warehouse.read("deliveries").select("source", "delivery_id", "landed_at", "outcome", "rows_loaded")
    found = sorted((r["source"], r["delivery_id"], r["outcome"], r["rows_loaded"]) for r in log.collect())
    assert found == [
        ("load", 5, "loaded", 2), ("load", 7, "repeated", 0), ("load", 8, "rejected", 0), ("load", 9, "loaded", 0), ("load", 10, "loaded", 2),
        ("response", 1, "loaded", 2), ("response", 1, "repeated", 0), ("response", 1, "repeated", 0),
        ("response", 2, "rejected", 0), ("response", 3, "loaded", 0), ("response", 4, "loaded", 2),
    ]
    assert log.where("outcome = 'loaded' and delivery_id = 1").first()["landed_at"] == log.agg({"landed_at": "min"}).first()[0]
    assert deliveries.load_deliveries(warehouse, *first) == 0 and log.count() == 11
    # A later run knows what the first has loaded.
    more = deliveries_of(spark, {7: good, 20: good, 21: ['{"coin_id": "n"}']}, response(1, "ab", "2024-02-01T00:00:00Z"), response(5, "c"))
    assert deliveries.load_deliveries(warehouse, *more) == 2
    assert coins_in(warehouse) == list("aabbcllmmn")
    new = warehouse.read("deliveries").where("loaded_by = 'deliveries-1'").select("delivery_id", "outcome").collect()
    assert sorted(map(tuple, new)) == [(1, "repeated"), (5, "loaded"), (20, "repeated"), (21, "loaded")]


def test_both_feeds_are_read_once(spark, scratch_dir):
    read = [spark.sparkContext.accumulator(0) for _ in range(2)]

    def counted(feed, seen):
        def rows(part):
            for r in part:
                seen.add(1)
                yield r

        return spark.createDataFrame(feed.rdd.mapPartitions(rows), feed.schema, verifySchema=False)

    good = ['{"coin_id": "l"}', "", '{"coin_id": "m"}']
    # Loads 1 and 2 differ in a blank line only, so both are new.
    feeds = deliveries_of(spark, {1: good, 2: [*good, "\t"], 3: good, 4: ["broken", " "]}, response(1, "ab"), response(1, "ab"), response(2, None))
    warehouse = Warehouse(spark, scratch_dir, "read_once")
    assert deliveries.load_deliveries(warehouse, *map(counted, feeds, read)) == 6
    assert [seen.value for seen in read] == [3, 12]
    outcomes = warehouse.read("deliveries").where("source = 'load'").select("delivery_id", "outcome").collect()
    assert sorted(map(tuple, outcomes)) == [(1, "loaded"), (2, "loaded"), (3, "repeated"), (4, "rejected")]


def test_parsed_responses_stay_in_place_if_few_repeat(spark, scratch_dir):
    plans = []

    class Watched(Warehouse):
        def append(self, df, table, partition_by=()):
            if table == refresh.RAW_TABLE:
                plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return super().append(df, table, partition_by)

    feeds = deliveries_of(spark, {1: ['{"coin_id": "l"}']}, *[response(n, [f"coin {n}"]) for n in [*range(2000), 0]])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    # Less than the list of all deliveries takes, more than the one that repeats.
    spark.conf.set(threshold, "4k")
    try:
        assert deliveries.load_deliveries(Watched(spark, scratch_dir, "few_repeat"), *feeds) == 2001
    finally:
        spark.conf.set(threshold, before)
    joins = [line for line in plans[0].splitlines() if "Join [delivery_row" in line]
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0]


def test_repair_rewrites_only_dates_with_copies(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, "repair")
    nan = float("nan")
    rows = [row("a", "2024-01-01T10:00:00Z", cap=5.0), row("a", "2024-01-01T10:00:00Z", cap=nan), row("b", "2024-01-02T10:00:00Z", cap=7.0)]
    refresh.append_snapshots(warehouse, raw_frame(spark, [*rows, rows[0], rows[1], rows[0]]))
    files = lambda: set(warehouse.read("raw_snapshots").inputFiles())
    before = files()
    report = sorted(tuple(r)[1:] for r in upkeep.repair_raw_history(warehouse).collect())
    assert report == [(1, 1, 7.0, 7.0), (5, 2, 15.0, 5.0)]
    after = files()
    assert len(before & after) == 1 and refresh.raw_table(warehouse).count() == 3
    assert all(r["rows_before"] == r["rows_after"] for r in upkeep.repair_raw_history(warehouse).collect()) and files() == after


def test_model_checks_count_planted_faults(spark, scratch_dir):
    warehouse = Warehouse(spark, scratch_dir, "checks")
    refresh.refresh_model(warehouse, golden(spark))
    found = lambda: dict(map(tuple, checks.model_quality_checks(warehouse).collect()))
    # b has two names. c and e have a day whose rank became NULL, which starts no version.
    right = {"fact_key": 0, "fact_coin": 0, "fact_date": 0, "coin_key": 1, "history_current": 0, "history_rank": 2, "summary_key": 1}
    assert found() == right
    fact = warehouse.read("fct_prices")
    extra = fact.where("coin_id = 'd' and full_date = '2023-12-31'").selectExpr("'new' as coin_id", "*").drop(fact["coin_id"])
    twice = fact.where("coin_id = 'a' and full_date = '2024-01-02'")
    strange = extra.withColumn("full_date", extra["full_date"] + 90)
    warehouse.replace(fact.unionByName(twice).unionByName(strange), "fct_prices", ["full_date"])
    assert found() == {**right, "fact_key": 1, "fact_coin": 1, "fact_date": 1, "history_current": 1, "history_rank": 3, "summary_key": 0}
