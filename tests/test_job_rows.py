"""Jobs over a folder with the hand-built snapshots of ``fixtures``; all expected rows were derived by hand."""

import tempfile

import pytest

from tests.fixtures import d, golden, ts
from tickerlake import jobs
from tickerlake.schemas import WATCHLIST_SCHEMA

# 30 and 31 December, 1 and 2 January.
DEC30, DEC31, JAN1, JAN2 = d("2023-12-30"), d("2023-12-31"), d("2024-01-01"), d("2024-01-02")
BETA = ("b", "Beta Two", "bbb", JAN2, 7.5, 1500.0, 1, 7.0, JAN1, 2)
ALPHA = ("a", "Alpha", "aaa", JAN2, 8.0, 800.0, 2, -11.0, JAN1, 1)

EXPECTED = {
    "rank_movements": [
        ("a", 1, DEC30, JAN1, False, None), ("a", 2, JAN1, None, True, 1),
        ("b", 2, DEC30, JAN1, False, None), ("b", 1, JAN1, None, True, 2),
        ("c", 3, DEC30, JAN1, False, None), ("c", 3, JAN1, None, True, 3),
        ("d", 4, DEC30, None, True, None),
        ("e", 5, DEC31, JAN2, False, None), ("e", None, JAN2, None, True, 5),
    ],
    "current_ranks": [("a", 2, JAN1), ("b", 1, JAN1), ("c", 3, JAN1), ("d", 4, DEC30), ("e", None, JAN2)],
    # Here NULL is a rank like any other, so e changed on 1 January.
    "rank_as_of_date": [("a", 2, JAN1), ("b", 1, JAN1), ("c", 3, JAN1), ("d", 4, DEC30), ("e", None, JAN1)],
    "coin_rank_summary": [
        ("a", DEC30, JAN2, 4, 2, 1, 2), ("b", DEC30, JAN2, 3, 2, 1, 2), ("c", DEC30, JAN2, 4, 2, 3, 3),
        ("d", DEC30, DEC31, 2, 1, 4, 4), ("e", DEC31, JAN2, 3, 2, 5, 5),
    ],
    "rank_moves_by_date": [(DEC30, 4, 4, 0, 0), (DEC31, 1, 1, 0, 0), (JAN1, 3, 0, 1, 1), (JAN2, 1, 0, 0, 0)],
    "disappeared_coins": [("d", DEC31, 2, 4)],
    "watchlist_daily_summary": [(1, *BETA), (3, *ALPHA)],
    "available_dates": [(JAN2, 1), (JAN1, 2), (DEC31, 3), (DEC30, 4)],
    "coin_observation_gaps": [("b", DEC31, DEC31, 1)],
    "coin_attribute_history": [
        ("a", "Alpha", "aaa", DEC30, None, True), ("b", "Beta", "bbb", DEC30, JAN2, False),
        ("b", "Beta Two", "bbb", JAN2, None, True), ("c", "Gamma", "ccc", DEC30, None, True),
        ("d", "Delta", "ddd", DEC30, None, True), ("e", "Epsilon", "eee", DEC31, None, True),
    ],
    "gainers_losers": [
        (1, "Beta Two", "bbb", 7.5, 7.0, 1), (2, "Alpha", "aaa", 9.5, 5.5, 2), (3, "Gamma", "ccc", 3.5, 0.0, 3),
        (4, "Alpha", "aaa", 8.0, -11.0, 2), (5, "Epsilon", "eee", 1.0, None, None),
    ],
    "market_breadth_by_date": [(DEC30, 4, 2, 1, 1, 0), (DEC31, 4, 1, 0, 1, 2), (JAN1, 4, 2, 1, 0, 1), (JAN2, 4, 1, 1, 1, 1)],
    # Pairs: a and d; a, b and c, whose earlier rows are older; a, b and c again.
    "market_index": [
        (DEC30, 0, 100.0), (DEC31, 2, 100 * 1500 / 1400), (JAN1, 3, 100 * 1500 / 1400 * 2650 / 2700),
        (JAN2, 3, 100 * 1500 / 1400 * 2650 / 2700),
    ],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="tickerlake-jobs-")
    golden(spark).write.parquet(f"{path}/price_snapshots.parquet")
    listed = [("core", "b", 1), ("core", "zz", 2), ("core", "a", 3), ("core", "b", 4), ("core", "A", 5), ("alt", "c", 1)]
    rows = [(*entry, ts("2023-01-01T00:00:00Z")) for entry in listed]
    spark.createDataFrame(rows, WATCHLIST_SCHEMA).write.parquet(f"{path}/watchlist.parquet")
    return path


@pytest.mark.parametrize("job", EXPECTED)
def test_rows(spark, folder, job):
    found = [tuple(r) for r in getattr(jobs, job)(spark, folder).collect()]
    rounded = lambda rows: sorted(repr(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in rows)
    assert rounded(found) == rounded(EXPECTED[job])


def test_rows_in_order(spark, folder):
    def ordered(job, *columns):
        return [tuple(r) for r in getattr(jobs, job)(spark, folder).orderBy("position").select(*columns).collect()]

    assert ordered("snapshot_by_rank", "coin_id", "price_usd") == [("b", 7.5), ("a", 9.5), ("a", 8.0), ("c", 3.5), ("e", 1.0)]
    assert ordered("snapshot_by_market_cap", "coin_id", "market_cap") == [("b", 1500), ("a", 950), ("a", 800), ("c", 350), ("e", None)]
    trend = jobs.price_trend(spark, folder).where("coin_name = 'Alpha'").orderBy("seq")
    assert [r["price_usd"] for r in trend.collect()] == [10.0, 12.0, 13.0, 9.0, 9.5, 8.0]
    page = jobs.top_by_market_cap(spark, folder).where("fetched_at = '2024-01-01 12:00:00'").orderBy("position")
    assert [r["coin_id"] for r in page.collect()] == ["b", "a", "c", "e"]
    assert {r["coin_id"] for r in jobs.filter_watchlist(spark, folder).collect()} == {"a", "b"}
    bars = jobs.market_cap_by_coin(spark, folder).where("snapshot_date = '2024-01-02'")
    assert dict(tuple(r)[1:] for r in bars.collect()) == {"Alpha": 1750.0, "Beta Two": 1500.0, "Gamma": 350.0, "Epsilon": None}


def test_latest_names_read_no_measures(spark, folder):
    names = jobs.dim_coin_latest(spark, folder)
    plan = names._jdf.queryExecution().executedPlan().toString()
    assert "fetched_at" in plan and "price_usd" not in plan and "market_cap" not in plan
    assert ("b", "Beta Two", "bbb") in [tuple(r) for r in names.collect()]


def test_candles(spark, folder):
    found = {(r["coin_id"], r["full_date"]): tuple(r)[2:] for r in jobs.price_candles(spark, folder).collect()}
    assert len(found) == 16 and found["a", DEC30] == (10.0, 12.0, 10.0, 12.0, 2) and found["a", JAN2] == (9.5, 9.5, 8.0, 8.0, 2)


def test_candles_shuffle_no_columns_beside_the_price_and_its_tie_rule(spark, folder):
    plan = jobs.price_candles(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "price_usd" in plan and "market_cap" not in plan and "volume_24h" not in plan


def test_dashboard_datasets(spark, folder):
    rows = jobs.dashboard_datasets(spark, folder).groupBy("dataset").count().collect()
    assert dict(map(tuple, rows)) == {
        "available_dates": 4, "scorecard": 1, "price_trend": 18, "market_cap_by_coin": 4,
        "snapshot_by_market_cap": 5, "snapshot_by_rank": 5, "gainers_losers": 5,
    }


def test_commentary_is_appended(spark, folder):
    prompt = jobs.commentary_prompts_rank_moves(spark, folder).collect()
    assert len(prompt) == 1 and "previous_rank" in prompt[0]["prompt"]
    # Coins stand in order of rank, each with its rank before.
    table = [line.split(" | ") for line in prompt[0]["prompt"].split("\n")[3:]]
    assert [(line[0], line[3], line[5]) for line in table] == [("Beta Two", "1", "2"), ("Alpha", "2", "1"), ("Gamma", "3", "3"), ("Epsilon", "n/a", "5")]
    said = jobs.daily_commentary(spark, folder, lambda system, text, limit: f"{limit}: {text.splitlines()[0]}").collect()
    assert sorted(r["snapshot_date"] for r in said) == [DEC30, DEC31, JAN1, JAN2]
    assert all(r["commentary"] == f"400: Market snapshot of {r['snapshot_date']}, page 1" for r in said)
