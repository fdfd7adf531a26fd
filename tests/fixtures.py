"""Small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as _dt

from tickerlake.schemas import RAW_SCHEMA

UTC = _dt.timezone.utc


def ts(text: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def d(text: str) -> _dt.date:
    return _dt.date.fromisoformat(text)


# Eighteen raw rows: coin a repeats within a day and straddles midnight, b
# skips a day and is renamed, c has ranks 3, NULL, 3, 3, d disappears and e
# starts late with ranks 5, NULL, NULL.
GOLDEN_CSV = """\
a,Alpha,aaa,10.0,1000,2,100,1.0,2023-12-30T09:00:00Z
a,Alpha,aaa,12.0,1200,1,110,2.0,2023-12-30T23:59:59.999999Z
b,Beta,bbb,5.5,1100,2,50,-1.0,2023-12-30T23:59:59.999999Z
c,Gamma,ccc,3.0,300,3,30,0.0,2023-12-30T23:59:59.999999Z
d,Delta,ddd,2.0,200,4,20,0.5,2023-12-30T23:59:59.999999Z
a,Alpha,aaa,13.0,1300,1,120,8.25,2023-12-31T00:00:00Z
c,Gamma,ccc,3.0,,,30,,2023-12-31T00:00:00Z
d,Delta,ddd,2.0,200,4,20,0.0,2023-12-31T00:00:00Z
e,Epsilon,eee,1.0,100,5,10,,2023-12-31T00:00:00Z
a,Alpha,aaa,9.0,900,2,130,-30.75,2024-01-01T12:00:00Z
b,Beta,bbb,7.0,1400,1,60,4.0,2024-01-01T12:00:00Z
c,Gamma,ccc,3.5,350,3,35,16.5,2024-01-01T12:00:00Z
e,Epsilon,eee,1.0,,,10,,2024-01-01T12:00:00Z
a,Alpha,aaa,9.5,950,2,140,5.5,2024-01-02T06:00:00Z
a,Alpha,aaa,8.0,800,2,150,-11.0,2024-01-02T18:00:00Z
b,Beta Two,bbb,7.5,1500,1,70,7.0,2024-01-02T18:00:00Z
c,Gamma,ccc,3.5,350,3,35,0.0,2024-01-02T18:00:00Z
e,Epsilon,eee,1.0,,,10,,2024-01-02T18:00:00Z
"""


def _parse(line: str):
    f = line.split(",")

    def num(x, cast=float):
        return None if x == "" else cast(x)

    return (
        f[0] or None,
        f[1] or None,
        f[2] or None,
        num(f[3]),
        num(f[4]),
        num(f[5], int),
        num(f[6]),
        num(f[7]),
        ts(f[8]),
    )


GOLDEN_ROWS = [_parse(line) for line in GOLDEN_CSV.strip().splitlines()]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def golden(spark):
    return raw_frame(spark, GOLDEN_ROWS)


def row(coin, fetched, rank=None, price=1.0, cap=None, name=None, symbol=None, change=None, volume=None):
    """A raw row with defaults for the columns a test does not care about."""
    return (coin, name or f"Name {coin}", symbol or f"s{coin}", price, cap, rank, volume, change, ts(fetched))
