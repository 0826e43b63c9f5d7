"""Text cleanup and hash keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(*parts, sep: str = " ") -> Column:
    """Join text with ``sep``; NULL when any part is NULL (unlike
    ``concat_ws``, which skips NULLs)."""
    cols = []
    for i, part in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(part))
    return F.concat(*cols)


def full_name(name_struct: str = "name") -> Column:
    """Forename, one space, surname, untrimmed; NULL if either is NULL."""
    return concat_text(F.col(f"{name_struct}.forename"), F.col(f"{name_struct}.surname"))


def strip_units(col, patterns: Sequence[str]) -> Column:
    """Delete every match of each pattern in turn; no trimming, no cast."""
    out = _col(col)
    for pattern in patterns:
        out = F.regexp_replace(out, pattern, "")
    return out


def recode_values(col, mapping: Mapping[str, str]) -> Column:
    """Replace exact, case-sensitive matches; other values pass through."""
    c = _col(col)
    out = None
    for source, target in mapping.items():
        out = (F.when(c == source, F.lit(target)) if out is None
               else out.when(c == source, F.lit(target)))
    return c if out is None else out.otherwise(c)


def surrogate_key(*parts, separator: str = "") -> Column:
    """Lower-case hex SHA-256 of the parts as text joined by ``separator``.

    With the default empty separator different rows can collide
    ('M1' + '23' and 'M12' + '3'); NULL if any part is NULL. Numbers are
    written as Spark casts them to text (5000.0, 1.0E7)."""
    texts = [_col(p).cast("string") for p in parts]
    if separator:
        joined = concat_text(*texts, sep=separator)
    else:
        joined = F.concat(*texts)
    return F.sha2(joined, 256)


def fill_null_strings(df: DataFrame, text: str) -> DataFrame:
    """Fill NULLs in text columns only; numbers and dates stay NULL."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.na.fill(text, subset=string_cols) if string_cols else df


def upper_text(col) -> Column:
    return F.upper(_col(col))


def number_in_text(text: Column) -> Column:
    """The number that a text states in decimal notation, spaces around it
    ignored; anything else ('NaN', 'Infinity', '36d') gives NULL."""
    trimmed = F.trim(text)
    decimal = trimmed.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(decimal, trimmed.try_cast("double"))
