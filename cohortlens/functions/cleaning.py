"""Turn delivered text into typed values without ever raising.

Spark runs with ANSI mode on, where a plain ``cast`` of junk text raises.
These helpers guard every conversion with a pattern first and use
``try_cast``, so dashes, blanks, ``1,234`` and ``NaN`` become null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction; no
# thousands separators, exponents, or words such as NaN and inf.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A number as a lenient numeric parser reads it: a plain decimal with an
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The characters Python's ``str.strip`` removes (tabs, newlines, no-break and
# other Unicode spaces), derived from ``str.isspace`` rather than listed.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove white space at both ends, as ``str.strip`` does (tabs, newlines
    and no-break spaces too, unlike ``trim``). ``btrim`` scans the ends only,
    so it is much cheaper per row than a regular expression."""
    return F.btrim(as_column(c), F.lit(WHITESPACE))


def plain_decimal(c: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal, else null."""
    s = strip_edges(c)
    return F.when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast("double"))


def number(c: Column | str) -> Column:
    """Trimmed text (or a numeric column) as a double; junk and NaN become null."""
    col = as_column(c)
    s = strip_edges(col.cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def number_or(c: Column | str, default: float) -> Column:
    """``number`` with a default for missing or unparseable values."""
    return F.coalesce(number(c), F.lit(float(default)))


def whole_number(c: Column | str, kind: str = "int") -> Column:
    """The value as an int (or another integer type ``kind``) when it parses as a
    whole number, else null."""
    x = number(c)
    return F.when(x == F.floor(x), x.try_cast(kind))
