"""Readers for every raw format the lake accepts.

All readers apply a declared schema on read and keep Spark's permissive
parse mode: a value that does not fit its type becomes NULL and its row
stays. Schemas are never inferred in production paths; the two inferring
readers exist for exploring unknown deliveries.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.feeds import DELIVERY_COLUMN, Feed


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """Within the block, many folders are listed in a few tasks per core.

    Spark's default is a task for each folder, up to 10,000 of them, which
    takes much longer than the listing itself. A lower setting is kept."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_csv_typed(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """A CSV file or folder bound to ``schema`` by position.

    With ``header`` the first line of every file is skipped, so headerless
    files read this way lose one row each.
    """
    return spark.read.csv(path, schema=schema, header=header, mode="PERMISSIVE")


def read_csv_checked(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every line of CSV files without quoted fields: the columns of
    ``schema``, ``line`` as it stands in the file, and ``reason``.

    ``reason`` is NULL for a good line, 'fields' for one with more or fewer
    fields than columns, and 'value' for one with a field that is neither
    empty nor readable as its type. Lines that repeat the column names are
    headers and left out."""
    columns = StructType.fromDDL(schema).fields
    lines = spark.read.text(path).where(F.col("value") != ",".join(column.name for column in columns))
    # Exploded from an array of one, so that a line is split once and not anew for every use of a field in a filter.
    lines = lines.select("value", F.explode(F.array(F.split("value", ",", -1))).alias("parts"))
    parts = F.col("parts")
    texts = [F.nullif(F.get(parts, F.lit(k)), F.lit("")) for k in range(len(columns))]
    values = [text.try_cast(column.dataType) for text, column in zip(texts, columns)]
    unreadable = F.lit(False)
    for text, value in zip(texts, values):
        unreadable = unreadable | (text.isNotNull() & value.isNull())
    reason = F.when(F.size(parts) != len(columns), "fields").when(unreadable, "value")
    return lines.select(*(value.alias(column.name) for value, column in zip(values, columns)),
                        F.col("value").alias("line"), reason.alias("reason"))


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with no schema and no header handling: string columns
    ``_c0`` to ``_cN``, and a header line reads as an ordinary row."""
    return spark.read.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON with one object per line; nested structs come from the schema."""
    return spark.read.json(path, schema=schema, mode="PERMISSIVE")


def read_json_multiline(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON documents spread over many lines, one per file; a top-level
    array gives one row per element. A folder reads every file in it.

    Such files cannot be split, so parallelism comes from the number of
    files: deliver many moderate files rather than one large one.
    """
    return spark.read.json(
        path, schema=schema, multiLine=True, mode="PERMISSIVE", recursiveFileLookup=True
    )


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with types inferred from the data; columns come back
    sorted by name and integers as BIGINT."""
    return spark.read.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    with few_listing_tasks(spark):
        return spark.read.parquet(path)


def read_parquet_partitioned(spark: SparkSession, path: str, predicate) -> DataFrame:
    """A partitioned Parquet dataset restricted by ``predicate``.

    A predicate on the partition column prunes whole folders at planning
    time, so only matching partitions are listed and read.
    """
    return spark.read.parquet(path).where(predicate)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def read_feed_files(spark: SparkSession, path: str, feed: Feed, schema: str | None = None) -> DataFrame:
    """Read ``path`` in the feed's format with its declared schema."""
    schema = schema or feed.schema
    if feed.fmt == "csv":
        return read_csv_typed(spark, path, schema, header=feed.header)
    if feed.fmt == "json":
        return read_json_lines(spark, path, schema)
    if feed.fmt == "json_multiline":
        return read_json_multiline(spark, path, schema)
    if feed.fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unknown feed format {feed.fmt!r}")


def delivery_path(raw_root: str, feed: Feed, file_date: str | None = None) -> str:
    """Folder of one delivery of a dated feed, or the feed's folder."""
    base = f"{raw_root.rstrip('/')}/{feed.location}"
    if feed.dated and file_date:
        return f"{base}/{DELIVERY_COLUMN}={file_date}"
    return base


def read_delivery(spark: SparkSession, raw_root: str, feed: Feed, file_date: str) -> DataFrame:
    """One delivery of a dated feed, with its ``file_date`` as a column."""
    if not feed.dated:
        raise ValueError(f"feed {feed.name} has no deliveries")
    df = read_feed_files(spark, delivery_path(raw_root, feed, file_date), feed)
    return df.withColumn(DELIVERY_COLUMN, F.lit(file_date))


def read_all_deliveries(spark: SparkSession, raw_root: str, feed: Feed) -> DataFrame:
    """Every delivery of a dated feed in one scan; ``file_date`` is taken
    from the delivery folder names and typed as text. A filter on it prunes
    whole deliveries."""
    if not feed.dated:
        raise ValueError(f"feed {feed.name} has no deliveries")
    schema = f"{feed.schema}, {DELIVERY_COLUMN} STRING"
    with few_listing_tasks(spark):
        return read_feed_files(spark, delivery_path(raw_root, feed), feed, schema=schema)


def read_feed(spark: SparkSession, raw_root: str, feed: Feed, file_date: str | None = None) -> DataFrame:
    """A feed as the loaders see it: one delivery when ``file_date`` is
    given for a dated feed, otherwise the whole feed folder."""
    if feed.dated and file_date:
        return read_delivery(spark, raw_root, feed, file_date)
    return read_feed_files(spark, delivery_path(raw_root, feed), feed)


def read_raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw feed delivered as one Parquet dataset per feed,
    ``<tables_dir>/<name>.parquet``, typed as the loaders declare it."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
