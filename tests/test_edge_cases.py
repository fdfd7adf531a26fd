"""Edge cases of ingestion, the fact, the history, totals and commentary."""

import json
import os
import time

from tests.fixtures import d, raw_frame, row, ts
from tickerlake.functions.formatting import whole_dollars
from tickerlake.plans import analytics, commentary, dashboard
from tickerlake.schemas import MARKET_RESPONSES_SCHEMA, SNAPSHOT_LINES_SCHEMA


def responses(spark, bodies, status=200):
    rows = [
        (i, "collector-test", ts("2024-01-01T10:00:00Z"), ts("2024-01-01T10:00:05Z"), status, b)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, MARKET_RESPONSES_SCHEMA)


def test_candles_of_tied_repeated_and_undated_rows(spark):
    first, last = "2024-01-01T10:00:00Z", "2024-01-01T20:00:00Z"
    nan = float("nan")
    rows = [
        # At both ends the greatest name wins, then the greatest price, whatever the market cap.
        row("t", first, price=9.0, name="A", cap=9.0), row("t", first, price=3.0, name="B", cap=9.0), row("t", first, price=4.0, name="B", cap=1.0),
        row("t", last, price=1.0, name="A"), row("t", last, price=0.5, name="B"), row("t", last, price=nan, name="C"), row("t", last, price=None, name="D"),
        row(None, first), row("gone", first, price=None),
    ]
    undated = [("u", name, "u", price, None, None, None, None, None) for name, price in [(None, 8.0), ("A", 5.0), ("A", 6.0), ("A", 6.0)]]
    raw = raw_frame(spark, [*rows, *rows, *undated]).repartition(3)
    found = {tuple(r) for r in analytics.price_candles(raw).collect()}
    assert found == {("t", d("2024-01-01"), 4.0, 9.0, 0.5, 0.5, 2), ("u", None, 6.0, 8.0, 5.0, 6.0, 0)}


def test_all_null_market_caps_total_zero_and_format(spark):
    raw = raw_frame(spark, [row("a", "2024-01-01T10:00:00Z", cap=None), row("b", "2024-01-01T11:00:00Z", cap=float("nan"))])
    card = dashboard.market_cap_scorecard(dashboard.total_market_cap(raw)).first()
    assert card["value"] == "$0"
    assert card["label"] == "Total Market Cap — 2024-01-01"


def test_whole_dollars_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (2.5000001,), (3.5,), (3600.0,), (1234567.49,)], "x double")
    assert [r[0] for r in df.select(whole_dollars("x")).collect()] == ["$2", "$3", "$4", "$3,600", "$1,234,567"]


def test_no_generator_means_no_call_and_null_commentary(spark):
    raw = raw_frame(spark, [row("a", "2024-01-01T10:00:00Z", rank=1)])
    prompts = commentary.commentary_prompts(raw)
    out = commentary.generate_commentary(prompts).collect()
    assert len(out) == 1 and out[0]["commentary"] is None
    assert "Name a" in out[0]["prompt"]


def test_generator_is_called_once_per_prompt_with_token_cap(spark):
    raw = raw_frame(spark, [row("a", "2024-01-01T10:00:00Z", rank=1), row("b", "2024-01-02T10:00:00Z", rank=1)])
    prompts = commentary.commentary_prompts(raw)

    # A stand-in generator for the test: echoes the cap and the prompt's first coin line.
    def stub(system, prompt, max_tokens):
        return f"{max_tokens}:{prompt.splitlines()[-1]}"

    out = {r["snapshot_date"]: r["commentary"] for r in commentary.generate_commentary(prompts, stub).collect()}
    assert out[d("2024-01-01")].startswith("400:Name a")
    assert out[d("2024-01-02")].startswith("400:Name b")


def test_the_generator_gets_prompts_in_small_portions(spark, scratch_dir):
    prompts = spark.range(4000, numPartitions=1).selectExpr("concat('made-up prompt ', id) as prompt")
    log = os.path.join(scratch_dir, "calls")

    # A stand-in generator for the test: notes each call and takes its time.
    def stub(system, prompt, max_tokens):
        with open(log, "a") as f:
            f.write(".")
        time.sleep(0.002)
        return prompt * 100

    first = commentary.generate_commentary(prompts, stub).where("commentary is not null").first()
    assert first["commentary"] == first["prompt"] * 100
    # The first answers arrive while most prompts have yet to reach the generator.
    assert os.path.getsize(log) < 2000


def test_prompt_lists_coins_in_rank_order(spark):
    rows = [row("c", "2024-01-01T10:00:00Z", rank=3), row("a", "2024-01-01T10:00:00Z", rank=1), row("n", "2024-01-01T10:00:00Z")]
    prompt = commentary.commentary_prompts(raw_frame(spark, rows)).first()["prompt"]
    lines = prompt.splitlines()
    assert [line.split(" | ")[0] for line in lines[-3:]] == ["Name a", "Name c", "Name n"]
