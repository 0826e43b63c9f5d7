"""Catalog tables: databases, managed and external tables, raw-file tables,
table-as-query, insert by position, partitions, views and descriptions.

All of these go through Spark's session catalog. Names are quoted with
backticks; values in DDL are plain literals. Metadata (table lists,
partition lists, descriptions) is small and read on the driver; table data
never is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _lit(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a layer's database if absent; managed tables land under
    ``location`` when given."""
    loc = f" LOCATION {_lit(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(name)}{loc}")


def reset_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Drop a database with its tables and create it again, empty."""
    spark.sql(f"DROP DATABASE IF EXISTS {_q(name)} CASCADE")
    create_database(spark, name, location)


def save_managed_table(df: DataFrame, name: str, mode: str = "errorifexists",
                       partition_by: Sequence[str] = ()) -> None:
    writer = df.write.format("parquet").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def save_external_table(df: DataFrame, name: str, path: str, mode: str = "errorifexists") -> None:
    """Write to a chosen path and register it; dropping the table later
    keeps the files."""
    df.write.format("parquet").mode(mode).option("path", path).saveAsTable(name)


def register_file_table(spark: SparkSession, name: str, schema: str, path: str, fmt: str,
                        options: dict[str, str] | None = None,
                        partitioned_by: Sequence[str] = ()) -> None:
    """Expose raw files to SQL without copying them, replacing an earlier
    registration of the same name (dropping it keeps the files). Partition
    folders under ``path`` are discovered and registered."""
    opts = dict(options or {})
    opts["path"] = path
    opt_sql = ", ".join(f"{k} {_lit(v)}" for k, v in opts.items())
    part_sql = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    spark.sql(f"CREATE TABLE {_q(name)} ({schema}) USING {fmt} OPTIONS ({opt_sql}){part_sql}")
    if partitioned_by:
        spark.sql(f"ALTER TABLE {_q(name)} RECOVER PARTITIONS")


def register_csv_table(spark: SparkSession, name: str, schema: str, path: str, header: bool = True,
                       partitioned_by: Sequence[str] = ()) -> None:
    register_file_table(spark, name, schema, path, "csv", {"header": str(header).lower()},
                        partitioned_by)


def register_json_table(spark: SparkSession, name: str, schema: str, path: str,
                        multiline: bool = False, partitioned_by: Sequence[str] = ()) -> None:
    opts = {"multiLine": "true", "recursiveFileLookup": "true"} if multiline else {}
    register_file_table(spark, name, schema, path, "json", opts, partitioned_by)


def create_parquet_table(spark: SparkSession, name: str, schema: str | None = None,
                         location: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Declare a typed Parquet table, empty or over existing files."""
    cols = f" ({schema})" if schema else ""
    loc = f" LOCATION {_lit(location)}" if location else ""
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {_q(name)}{cols} USING parquet{part}{loc}")


def create_table_as(df: DataFrame, name: str) -> None:
    """Materialise a query as a new table; fails if the table exists."""
    save_managed_table(df, name, mode="errorifexists")


def create_partitioned_table(df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Store ``df`` as a new managed table with a folder for each partition
    value; fails if the table exists.

    The table is declared first and then filled, so the write itself reports
    its partitions. Created from the query in one statement, a table has all
    its folders searched twice more to find them."""
    columns = [c for c in df.columns if c not in partition_by] + list(partition_by)
    types = dict(df.dtypes)
    create_parquet_table(df.sparkSession, name, ", ".join(f"`{c}` {types[c]}" for c in columns), partition_by=partition_by)
    insert_select(df.select(*columns), name)


def replace_table_as(df: DataFrame, name: str) -> None:
    """Create or replace a table from a query."""
    save_managed_table(df, name, mode="overwrite")


def insert_select(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Append (or overwrite) rows into an existing table, matching columns
    by position, not by name."""
    df.write.insertInto(name, overwrite=overwrite)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, overwriting a partitioned catalog table replaces
    only the partitions written (the writer option alone is ignored by
    ``insertInto``, which would wipe every partition)."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def drop_table(spark: SparkSession, name: str, if_exists: bool = True) -> None:
    """Unregister a table: a managed table's files go with it, an external
    table's files stay."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{_q(name)}")


def drop_partitions(spark: SparkSession, name: str, column: str, values: Iterable, at_once: int = 500) -> bool:
    """Remove the named partitions if the table and partitions exist, in
    statements of ``at_once`` partitions each. ``values`` may be an iterator;
    it is never held whole. Returns False, doing nothing, when the table is absent."""
    if not spark.catalog.tableExists(name):
        return False
    for some in batched(values, at_once):
        specs = ", ".join(f"PARTITION ({column} = {_lit(v)})" for v in some)
        spark.sql(f"ALTER TABLE {_q(name)} DROP IF EXISTS {specs}")
    return True


def show_partitions(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"SHOW PARTITIONS {_q(name)}")


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Name a DataFrame as a session view, replacing any earlier binding,
    and query it in SQL."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables of a database (the current one by default); session views,
    which SHOW TABLES also lists, are left out."""
    listing = spark.sql(f"SHOW TABLES IN {_q(database)}") if database else spark.sql("SHOW TABLES")
    return listing.where(~F.col("isTemporary"))


def list_databases(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW DATABASES")


def use_database(spark: SparkSession, name: str) -> str:
    """Make ``name`` the current database and report it."""
    spark.sql(f"USE {_q(name)}")
    return current_database(spark)


def current_database(spark: SparkSession) -> str:
    return spark.catalog.currentDatabase()


def describe_database(spark: SparkSession, name: str) -> dict[str, str]:
    """A database's name, location and other properties."""
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED {_q(name)}").collect()
    return {r[0]: r[1] for r in rows}


def table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """Provider, location and type (MANAGED or EXTERNAL) of a table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(name)}").collect()
    return {r["col_name"]: r["data_type"] for r in rows if r["col_name"] in ("Provider", "Location", "Type")}


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of every table in ``database``, with the
    table's format, location and whether it is managed or external."""
    out = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary:
            continue
        full = f"{database}.{table.name}"
        details = table_details(spark, full)
        for col in spark.catalog.listColumns(full):
            out.append((
                database, table.name, col.name, col.dataType, bool(col.isPartition),
                details.get("Provider"), details.get("Location"), details.get("Type"),
            ))
    return spark.createDataFrame(
        out,
        "database STRING, table_name STRING, column_name STRING, data_type STRING, "
        "is_partition BOOLEAN, format STRING, location STRING, table_type STRING",
    )


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def path_readable(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files can still be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return False
        raise


def row_count_frame(df: DataFrame, label: str, label_col: str = "table_name") -> DataFrame:
    return df.agg(F.lit(label).alias(label_col), F.count(F.lit(1)).alias("row_count"))
