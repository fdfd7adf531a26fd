"""Rank versions of each coin, kept as state of a stream.

The state of a coin is its rank on each date, so it is bounded by the number of dates. A batch reads
and writes the state of its own coins only, and reports only those versions that it changed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

STATE_SCHEMA = "revision long, days array<int>, ranks array<long>, reported array<long>"
# Days count from 1970-01-01. ``removed`` marks a version that late rows have undone.
CHANGE_SCHEMA = (
    "coin_id string, market_cap_rank long, start_day int, end_day int, removed boolean, revision long"
)


def versions(ranks: dict[int | None, int | None]) -> dict[int | None, tuple[int | None, int | None]]:
    """Rank and end of each version by its start, from the rank on each day.

    A version starts on the first day, after a day without a rank, and where the rank changes to another.
    """
    starts, previous = [], None
    for day in sorted(ranks, key=lambda d: (d is not None, d)):
        rank = ranks[day]
        if previous is None or rank not in (None, previous):
            starts.append(day)
        previous = rank
    return {start: (ranks[start], end) for start, end in zip(starts, [*starts[1:], None])}


class RankVersions(StatefulProcessor):
    """Takes rows of ``day``, ``market_cap_rank`` and ``reported_at``; the latest report of a day holds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.coin = handle.getValueState("coin", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        revision, days, ranks, reported = self.coin.get() or (0, [], [], [])
        ranks, reported = dict(zip(days, ranks)), dict(zip(days, reported))
        before = versions(ranks)
        for row in rows:
            if row.reported_at >= reported.get(row.day, row.reported_at):
                ranks[row.day], reported[row.day] = row.market_cap_rank, row.reported_at
        after = versions(ranks)
        revision += 1
        self.coin.update((revision, list(ranks), list(ranks.values()), [reported[day] for day in ranks]))
        for start in before.keys() | after.keys():
            if before.get(start) != after.get(start):
                rank, end = after.get(start, (None, None))
                yield Row(
                    coin_id=key[0], market_cap_rank=rank, start_day=start, end_day=end,
                    removed=start not in after, revision=revision,
                )

    def close(self) -> None:
        pass
