"""Text rendering of numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the scorecard label and its date: an em dash (U+2014)
# with one space on each side.
SCORECARD_LABEL = "Total Market Cap — "


def whole_dollars(x: str | Column) -> Column:
    """'$' + the value rounded half-to-even, with ',' thousands separators.

    The double itself is rounded, so 2.5 gives '$2' and 2.5000001 gives '$3'.
    The result is a decimal, so large totals keep every digit.
    """
    col = F.col(x) if isinstance(x, str) else x
    rounded = F.rint(col).cast("decimal(38,0)")
    return F.concat(F.lit("$"), F.format_number(rounded, 0))


def iso_utc(ts: str | Column) -> Column:
    """ISO-8601 UTC text with all six fraction digits and an explicit offset.

    ``to_json`` would cut timestamps to milliseconds. The text is built from the
    microseconds since 1970, which do not depend on the session time zone.
    """
    micros = F.unix_micros(ts)
    second = F.floor(micros / 1_000_000)
    day = F.floor(second / 86_400)
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int")).cast("string")
    clock = second - day * 86_400
    parts = [F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60, F.pmod(micros, F.lit(1_000_000))]
    return F.concat(date, F.format_string("T%02d:%02d:%02d.%06d+00:00", *parts))
