"""Projection, join, aggregation, ranking and ordering helpers.

These are thin on purpose: each states one relational step so jobs read as
plans. Join strategy is left to Spark: a side under the broadcast threshold
(by statistics, or measured at run time by adaptive execution) is
broadcast, anything larger is sort-merge joined, and adaptive skew handling
splits a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Sequence) -> DataFrame:
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def flatten_struct(df: DataFrame, struct: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Lift struct fields to top-level columns, replacing the struct."""
    if fields is None:
        fields = [f.name for f in df.schema[struct].dataType.fields]
    others = [c for c in df.columns if c != struct]
    return df.select(*others, *[F.col(f"{struct}.{f}").alias(f) for f in fields])


def add_lineage(df: DataFrame, data_source: str, file_date: str | None = None) -> DataFrame:
    out = df.withColumn("data_source", F.lit(data_source).cast("string"))
    if file_date is not None:
        out = out.withColumn("file_date", F.lit(file_date).cast("string"))
    return out


def join_inner(left: DataFrame, right: DataFrame, on, cols: Sequence | None = None) -> DataFrame:
    out = left.join(right, on, "inner")
    return out.select(*cols) if cols is not None else out


def join_filtered(dim: DataFrame, fact: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Join a dimension to the rows of a fact that pass ``predicate``; the
    filter is applied before the join and pushed to the fact's scan."""
    return dim.join(fact.where(predicate), key, "inner")


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_if(predicate: Column) -> Column:
    """Rows where ``predicate`` is true; 0, never NULL, when none are."""
    return F.count(F.when(predicate, F.lit(1)))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Rank rows within each partition; ties share a rank and the next rank
    skips (1, 1, 3)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order)


def limit_rows(df: DataFrame, n: int = 20, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; give ``order`` to make the choice deterministic
    (Spark then plans a top-k, not a full sort)."""
    if order:
        df = df.orderBy(*order)
    return df.limit(n)
