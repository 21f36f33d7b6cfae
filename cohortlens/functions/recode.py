"""Recodes: code-to-label lookups, ordered pattern classifiers and code prefixes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.cleaning import as_column, strip_edges


def lookup(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Map a code to its label; a miss gives ``default`` (a value or Column)."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    found = F.try_element_at(F.create_map(*pairs), as_column(c))
    if default is None:
        return found
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(found, fallback)


def first_match(c: Column | str, patterns: Sequence[tuple[str, str]]) -> Column:
    """Label of the first ``(regex, label)`` pair whose regex occurs in ``c``."""
    col = as_column(c)
    expr = None
    for pattern, label in patterns:
        expr = (F.when(col.rlike(pattern), F.lit(label)) if expr is None
                else expr.when(col.rlike(pattern), F.lit(label)))
    return expr


def cip_family(code: Column | str) -> Column:
    """Two-digit family of a programme code: text before the first dot,
    left-padded with zeros to two characters and never cut (``1.0101`` -> ``01``).
    """
    head = F.substring_index(strip_edges(code), ".", 1)
    return F.when(F.length(head) < 2, F.lpad(head, 2, "0")).otherwise(head)


def cip_prefix(code: Column | str) -> Column:
    """Four-digit prefix: family, a dot and the first two characters after the
    first dot; a code without a dot gives the family alone."""
    s = strip_edges(code)
    return F.when(F.instr(s, ".") > 0,
                  F.concat(cip_family(code), F.lit("."), _after_dot(s))
                  ).otherwise(cip_family(code))


def _after_dot(s: Column) -> Column:
    """First two characters after the first dot of ``s``."""
    return F.substring(F.split(s, r"\.", 2).getItem(1), 1, 2)


def prefix_track(prefix: Column | str, trimmed_code: Column | str,
                 tracks: Mapping[str, str], family_fallback: Sequence[tuple[str, str]],
                 default: str) -> Column:
    """Track of a programme: exact prefix map, then a code-start fallback,
    then a default."""
    code = as_column(trimmed_code)
    fallback = None
    for start, label in family_fallback:
        cond = code.startswith(start)
        fallback = F.when(cond, F.lit(label)) if fallback is None else fallback.when(cond, F.lit(label))
    fallback = F.lit(default) if fallback is None else fallback.otherwise(F.lit(default))
    return lookup(prefix, tracks, fallback)
