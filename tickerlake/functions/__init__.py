"""Column expressions shared by the operators and plans."""

from tickerlake.functions.dates import date_parts, day_start, utc_date
from tickerlake.functions.formatting import iso_utc, whole_dollars
from tickerlake.functions.values import nan_to_null

__all__ = ["date_parts", "day_start", "iso_utc", "nan_to_null", "utc_date", "whole_dollars"]
