"""Writers for the processed, presentation and cleaned layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parallelism(df: DataFrame) -> int:
    """Tasks for a partitioned write: the cluster's parallelism, or the
    number of shuffle partitions where that is set higher for large data.

    A write that creates many partition folders is bound by per-file work,
    not data volume, so its tasks must not be coalesced away by adaptive
    execution just because the rows are few; an explicit partition count
    is kept as given."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def cluster_for_write(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Hash-cluster rows on the partition columns over ``write_parallelism``
    tasks: each partition value is written by one task as one file."""
    return df.repartition(write_parallelism(df), *cols)


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole dataset."""
    df.write.mode("overwrite").parquet(path)


def write_append(df: DataFrame, path: str) -> None:
    """Add rows; nothing is deduplicated."""
    df.write.mode("append").parquet(path)


def write_new(df: DataFrame, path: str) -> None:
    """Write once; fails, changing nothing, if the path already exists."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned_overwrite(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """One folder per partition value; every earlier partition is removed,
    including values absent from ``df``. Tasks are sized by the data: a large
    partition value is split over several, small ones share one."""
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .parquet(path)
    )


def write_partitioned_append(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Add files under the partition folders, replacing nothing."""
    cluster_for_write(df, cols).write.mode("append").partitionBy(*cols).parquet(path)


def replace_partitions(df: DataFrame, path: str, cols: Sequence[str], clustered: bool = False) -> None:
    """Incremental load: replace exactly the partitions present in ``df``
    and keep every other one. Writing the same rows again leaves the same
    state. This is one job with no driver-side loop over partitions.

    Rows are clustered on the partition columns first so each partition is
    written by one task as one file; pass ``clustered=True`` when ``df`` is
    already hash-partitioned by them over ``write_parallelism`` tasks to
    skip that shuffle.
    """
    (
        (df if clustered else cluster_for_write(df, cols))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def write_mode(df: DataFrame, path: str, mode: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
