"""DuckDB statements stating what the queries return.

Each ``<name>.sql`` is an independent formulation of the query of the same
name over the landed tables (``price_snapshots``, ``market_responses``,
``snapshot_lines``, ``watchlist``), used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The statement for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries that have a statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
