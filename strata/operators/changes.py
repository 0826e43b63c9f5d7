"""Row changes as pure DataFrame-to-DataFrame functions.

Update, delete and merge return a table's next state. They follow SQL's
rules: only a condition that is true selects a row (NULL does not), every
assignment sees the row's old values, NULL keys never match, and two source
rows for one target key are an error rather than an arbitrary choice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.predicates import definitely


def update_rows(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns where ``condition`` is true, keeping column types.
    All new values are computed from the old row in one projection."""
    hit = definitely(condition)
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        if name in assignments:
            cols.append(F.when(hit, assignments[name].cast(types[name])).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~definitely(condition))


def fail_on_duplicate_keys(df: DataFrame, keys: Sequence[str], message: str) -> DataFrame:
    """Pass rows through, failing the job if two rows share a key. The check
    rides on the rows' own shuffle by key; no separate job runs."""
    dup = F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    first_key = keys[0]
    return df.withColumn(
        first_key, F.when(dup, F.raise_error(F.lit(message))).otherwise(F.col(first_key))
    )


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_cols: Sequence[str], when_date: Column,
                 created_col: str = "createdDate", updated_col: str = "updatedDate") -> DataFrame:
    """Upsert ``source`` into ``target``.

    A matched row takes the source's ``update_cols``, keeps ``created_col``
    and sets ``updated_col`` to ``when_date``. A new key is inserted with
    ``created_col`` = ``when_date`` and a NULL ``updated_col``. Other target
    rows are untouched. Matches are found with presence flags, so NULL
    payload values cannot be mistaken for a missing row; NULL keys never
    match.
    """
    src = fail_on_duplicate_keys(source, keys, "two source rows match one target key")
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = src.withColumn("_in_source", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_target").isNotNull()
    in_s = F.col("s._in_source").isNotNull()
    out = []
    for name in target.columns:
        if name in keys:
            out.append(F.when(in_t, F.col(f"t.{name}")).otherwise(F.col(f"s.{name}")).alias(name))
        elif name in update_cols:
            out.append(F.when(in_s, F.col(f"s.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        elif name == created_col:
            out.append(F.when(in_t, F.col(f"t.{name}")).otherwise(when_date).alias(name))
        elif name == updated_col:
            out.append(F.when(in_t & in_s, when_date).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.when(in_t, F.col(f"t.{name}")).alias(name))
    types = dict(target.dtypes)
    return joined.select(*[c.cast(types[n]).alias(n) for c, n in zip(out, target.columns)])


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the source rows whose key is absent from the target; existing
    rows are not changed."""
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def conform_to_schema(df: DataFrame, columns: Sequence[tuple[str, Column | None, str]]) -> DataFrame:
    """Cast rows to a typed table's columns: each entry is (name,
    expression or None for NULL, type)."""
    return df.select(*[
        (expr if expr is not None else F.lit(None)).cast(dtype).alias(name)
        for name, expr, dtype in columns
    ])
