"""Column expressions: every function takes and returns a Spark ``Column``.

All of them are built-in expressions, so they stay inside whole-stage code
generation and run on the executors without any Python.
"""

from cohortlens.functions.arithmetic import (
    change_class,
    complement,
    round_half_even,
    share_pct,
)
from cohortlens.functions.cleaning import (
    as_column,
    number,
    number_or,
    plain_decimal,
    strip_edges,
    whole_number,
)
from cohortlens.functions.recode import (
    cip_family,
    cip_prefix,
    first_match,
    lookup,
    prefix_track,
)

__all__ = [
    "as_column", "change_class", "cip_family", "cip_prefix", "complement",
    "first_match", "lookup", "number", "number_or", "plain_decimal",
    "prefix_track", "round_half_even", "share_pct", "strip_edges",
    "whole_number",
]
