"""Upkeep of the raw table, and reports over many dates, against plain Python on small hand-built rows."""

import datetime as _dt
import json
import statistics

import pytest

from tests.fixtures import d, raw_frame, row, ts
from tickerlake.plans import  refresh, upkeep
from tickerlake.schemas import MARKET_RESPONSES_SCHEMA, SNAPSHOT_LINES_SCHEMA
from tickerlake.sources.tables import Warehouse


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def day(n):
    return f"{d('2024-01-01') + _dt.timedelta(days=n)}T12:00:00Z"


@pytest.fixture()
def warehouse(spark, scratch_dir, request):
    return Warehouse(spark, scratch_dir, namespace=f"case_{abs(hash(request.node.name))}")


def test_missing_days_are_filled_once(spark, warehouse):
    refresh.append_snapshots(warehouse, raw_frame(spark, [row("a", day(0)), row("b", day(1))]))
    # Made-up deliveries: both feeds bring a's missing day, once with the same row and once with another price.
    entry = {"id": "a", "name": "A", "symbol": "a", "current_price": 2.0}
    body = json.dumps([entry, {**entry, "id": "b"}])
    values = {"requested_at": ts(day(1)), "landed_at": ts(day(1)), "collector": "c", "http_status": 200, "body": body}
    responses = [tuple({**values, "response_id": n}.get(c) for c in MARKET_RESPONSES_SCHEMA.names) for n in (1, 2)]
    responses = spark.createDataFrame(responses, MARKET_RESPONSES_SCHEMA)
    line = {"coin_id": "a", "coin_name": "A", "symbol": "a", "fetched_at": day(1)}
    lines = [{"load_id": 1, "line_no": n, "line": json.dumps({**line, "price_usd": n + 1.0})} for n in (1, 2)]
    lines = spark.createDataFrame([tuple(r.get(c) for c in SNAPSHOT_LINES_SCHEMA.names) for r in lines], SNAPSHOT_LINES_SCHEMA)
    name = upkeep.backfill_missing_days(warehouse, responses, lines)
    saved = warehouse.read(refresh.RAW_TABLE)
    added = [(r["coin_id"], r["price_usd"]) for r in saved.where(saved["loaded_by"] == name).collect()]
    assert sorted(added) == [("a", 2.0), ("a", 3.0)]
    upkeep.backfill_missing_days(warehouse, responses, lines)
    assert refresh.raw_table(warehouse).count() == 4
