"""Generic operators over keyed snapshot tables.

They take column names as arguments, so they apply to any table with an
entity key and an observation time; the market model composes them.
"""

from tickerlake.operators.asof import as_of_join
from tickerlake.operators.latest import latest_per_key
from tickerlake.operators.numbering import number_rows
from tickerlake.operators.scd2 import change_starts, scd2, validity_intervals
from tickerlake.operators.topk import top_k_per_group

__all__ = [
    "as_of_join",
    "change_starts",
    "latest_per_key",
    "number_rows",
    "scd2",
    "top_k_per_group",
    "validity_intervals",
]
