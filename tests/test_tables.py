"""Warehouse tables, incremental merges and the backfill."""

import os

from tests.fixtures import golden
from tickerlake.plans import refresh
from tickerlake.sources.tables import Warehouse


def _wh(spark, scratch_dir, name="w"):
    return Warehouse(spark, os.path.join(scratch_dir, name), namespace=f"t_{os.path.basename(scratch_dir).replace('-', '_')}_{name}")


def test_replace_twice_and_append_twice(spark, scratch_dir):
    wh = _wh(spark, scratch_dir)
    raw = golden(spark)
    assert refresh.append_snapshots(wh, raw) == 18
    assert refresh.append_snapshots(wh, raw) == 18
    assert refresh.raw_table(wh).count() == 36
    first = refresh.refresh_model(wh)
    second = refresh.refresh_model(wh)
    assert first == second
    assert first == {"dim_coin": 6, "dim_date": 4, "fct_prices": 16, "dim_coin_history": 9, "vw_daily_summary": 5}
