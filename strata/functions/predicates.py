"""Row filters with SQL's three-valued logic: a NULL predicate drops the
row in a filter, and only a true condition selects a row for a change."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals(col, value) -> Column:
    return _col(col) == F.lit(value)


def compare(col, op: str, value) -> Column:
    c, v = _col(col), F.lit(value)
    ops = {"<": c < v, "<=": c <= v, ">": c > v, ">=": c >= v, "=": c == v, "==": c == v,
           "!=": c != v, "<>": c != v}
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    return ops[op]


def is_in(col, values: Iterable) -> Column:
    return _col(col).isin(list(values))


def between(col, lo, hi) -> Column:
    """Both ends inclusive; NULL never matches."""
    return _col(col).between(lo, hi)


def all_of(*predicates: Column) -> Column:
    out = predicates[0]
    for p in predicates[1:]:
        out = out & p
    return out


def any_of(*predicates: Column) -> Column:
    out = predicates[0]
    for p in predicates[1:]:
        out = out | p
    return out


def is_missing(col) -> Column:
    return _col(col).isNull()


def is_sentinel(col, text: str) -> Column:
    """The literal text (for example 'null'), which is not SQL NULL."""
    return _col(col) == F.lit(text)


def numeric_text(col, op: str, value, to_type: str = "double") -> Column:
    """Compare text with a number; text that is not a number, after
    trimming spaces, never matches and raises no error."""
    return compare(F.trim(_col(col)).try_cast(to_type), op, value)


def definitely(condition: Column) -> Column:
    """True only where ``condition`` is true; NULL counts as false."""
    return F.coalesce(condition, F.lit(False))
