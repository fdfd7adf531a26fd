"""Prompts for generated market commentary, the generator call and its table.

A date's snapshots are listed in rank order on numbered pages of ``PAGE_ROWS``
rows, with one prompt for each page. Every snapshot is on exactly one page, and
no prompt grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators.numbering import number_rows
from tickerlake.plans.dashboard import rank_order
from tickerlake.plans.model import with_snapshot_date

PAGE_ROWS = 100
MAX_TOKENS = 400

# System instruction sent with every prompt.
SYSTEM_MESSAGE = "Explain digital coin markets to newsletter readers: plain words, no advice, a few sentences."

REQUEST = "In three or four sentences, tell newsletter readers how the market moved and which coins stood out."
MOVES_REQUEST = "In three or four sentences, tell newsletter readers which coins changed rank and which prices moved most."


def _number(name: str, decimals: int) -> Column:
    """The value with fixed decimals, exact halves to the even digit; ``n/a`` for NULL, NaN and infinities."""
    text = F.expr(f"format_number({name}, '0.{'0' * decimals}')")
    return F.when(F.abs(name) < float("inf"), text).otherwise("n/a")


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("n/a"))


LISTED = {
    "coin_name": lambda: _text("coin_name"),
    "symbol": lambda: _text("symbol"),
    "price_usd": lambda: _number("price_usd", 8),
    "market_cap_rank": lambda: _text("market_cap_rank"),
    "price_change_24h": lambda: _number("price_change_24h", 2),
    "previous_rank": lambda: _text("previous_rank"),
    "rank_changed_on": lambda: _text("rank_changed_on"),
}


def _pages(rows: DataFrame, order: Sequence[Column], columns: Sequence[str], request: str) -> DataFrame:
    """``snapshot_date``, ``page`` and ``prompt``; ``rows`` has ``snapshot_date``."""
    numbered = number_rows(rows, order, ["snapshot_date"])
    lines = numbered.select(
        "snapshot_date",
        F.expr(f"cast((position - 1) div {PAGE_ROWS} + 1 as int)").alias("page"),
        F.struct("position", F.concat_ws(" | ", *[LISTED[c]() for c in columns]).alias("line")).alias("entry"),
    )
    pages = lines.groupBy("snapshot_date", "page").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    title = F.format_string("Market snapshot of %s, page %d", F.date_format("snapshot_date", "yyyy-MM-dd"), "page")
    listed = F.array_join(F.col("entries.line"), "\n")
    return pages.select(
        "snapshot_date", "page", F.concat_ws("\n", title, F.lit(request), F.lit(" | ".join(columns)), listed).alias("prompt")
    )


def commentary_prompts(raw: DataFrame) -> DataFrame:
    """The prompts of every date over its raw snapshots: (snapshot_date, page, prompt)."""
    columns = ["coin_name", "symbol", "price_usd", "market_cap_rank", "price_change_24h"]
    return _pages(with_snapshot_date(raw), rank_order(), columns, REQUEST)


def commentary_prompts_rank_moves(summary: DataFrame) -> DataFrame:
    """The prompts over the latest-day summary with rank movements."""
    order = [F.col(c).asc_nulls_last() for c in ("market_cap_rank", "coin_id")]
    return _pages(summary.withColumnRenamed("full_date", "snapshot_date"), order, list(LISTED), MOVES_REQUEST)


Generator = Callable[[str, str, int], str | None]


def generate_commentary(
    prompts: DataFrame, generator: Generator | None = None, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Adds ``commentary``: the generator's first answer to each prompt.

    ``generator(system_message, prompt, max_tokens)`` is called once per
    prompt inside the executors, never on the driver. With no generator no call
    is made and the commentary is NULL. Task retries call the generator again,
    so store the result once (``append_commentary``) and read it from there.

    Workers receive only the prompts, about a hundred at a time. Arrow would hand
    them thousands of these long texts at once, so it stays off here.
    """
    if generator is None:
        return prompts.withColumn("commentary", F.lit(None).cast("string"))

    def call(prompt: str | None) -> str | None:
        return generator(SYSTEM_MESSAGE, prompt, max_tokens)

    # Nondeterministic, so that no plan repeats a call.
    answer = F.udf(call, T.StringType(), useArrow=False).asNondeterministic()
    return prompts.withColumn("commentary", answer("prompt"))


def commentary_rows(generated: DataFrame, generated_at: Column | None = None) -> DataFrame:
    """Rows of the commentary table: snapshot_date, page, prompt, commentary, generated_at."""
    stamp = generated_at if generated_at is not None else F.current_timestamp()
    return generated.select("snapshot_date", "page", "prompt", "commentary", stamp.alias("generated_at"))
