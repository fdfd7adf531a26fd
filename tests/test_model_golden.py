"""The model on a hand-built fixture with hand-derived answers."""

from tests.fixtures import d, golden
from tickerlake.plans import dashboard


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


HISTORY = [
    ("a", 1, "2023-12-30", "2024-01-01", False),
    ("a", 2, "2024-01-01", None, True),
    ("b", 2, "2023-12-30", "2024-01-01", False),
    ("b", 1, "2024-01-01", None, True),
    ("c", 3, "2023-12-30", "2024-01-01", False),
    ("c", 3, "2024-01-01", None, True),
    ("d", 4, "2023-12-30", None, True),
    ("e", 5, "2023-12-31", "2024-01-02", False),
    ("e", None, "2024-01-02", None, True),
]

HISTORY_NULL_SAFE = [h for h in HISTORY if h[0] in ("a", "b", "d")] + [
    ("c", 3, "2023-12-30", "2023-12-31", False),
    ("c", None, "2023-12-31", "2024-01-01", False),
    ("c", 3, "2024-01-01", None, True),
    ("e", 5, "2023-12-31", "2024-01-01", False),
    ("e", None, "2024-01-01", None, True),
]


def _expected(rows):
    return sorted(
        ((c, r, d(f), d(t) if t else None, cur) for c, r, f, t, cur in rows), key=repr
    )


def test_gainers_losers_order(spark):
    snapshot = dashboard.snapshot_on_date(golden(spark))
    out = dashboard.gainers_losers(snapshot).orderBy("position").collect()
    assert [(r["coin_name"], r["price_change_24h"]) for r in out] == [
        ("Beta Two", 7.0),
        ("Alpha", 5.5),
        ("Gamma", 0.0),
        ("Alpha", -11.0),
        ("Epsilon", None),
    ]
    assert [r["position"] for r in out] == [1, 2, 3, 4, 5]


def test_snapshot_by_rank_puts_unranked_last(spark):
    snapshot = dashboard.snapshot_on_date(golden(spark))
    out = dashboard.snapshot_by_rank(snapshot).orderBy("position").collect()
    assert [r["market_cap_rank"] for r in out] == [1, 2, 2, 3, None]


def test_boundary_timestamps_stay_on_their_date(spark):
    raw = golden(spark)
    dated = {(r["fetched_at"].isoformat(), r["snapshot_date"]) for r in dashboard.scan_history(raw).collect()}
    assert any(t.endswith("23:59:59.999999") and s == d("2023-12-30") for t, s in dated)
    assert any(t.endswith("00:00:00") and s == d("2023-12-31") for t, s in dated)
