"""The versioned driver table and other tables with history.

Weekly driver deliveries are upserted into a typed driver table whose
history is kept: version 0 is the empty table, version k the k-th delivery
in ascending delivery date, committed at that date's midnight in the
session time zone (version 0 at 2020-01-01 00:00). On top of that history
run time travel (by version or time), the version listing, retention
purges, deletes and insert-only restores.

Each ``*_report`` function takes ``(spark, tables_dir)`` with one
``<feed>.parquet`` per raw feed and builds its history in a fresh folder
under the cluster's shared folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import delivery_midnight, parse_iso_date
from strata.layout import Layout
from strata.operators import catalog, changes
from strata.operators.history import VersionedTable
from strata.plans import racing
from strata.session import new_database_name, path_exists
from strata.sources import sinks
from strata.sources.readers import read_raw_table

DRIVER_TABLE_SCHEMA = (
    "driverId BIGINT, dob DATE, forename STRING, surname STRING, createdDate DATE, updatedDate DATE"
)
DRIVER_TABLE_COLUMNS = ["driverId", "dob", "forename", "surname", "createdDate", "updatedDate"]
VERSION_ZERO_AT = _dt.datetime(2020, 1, 1)
DEFAULT_CUTOFF = "2023-01-01"
DEFAULT_RETAIN_HOURS = 24 * 365


def conform_driver_updates(updates: DataFrame) -> DataFrame:
    """Raw update rows cast to the typed driver table's columns: ``dob`` as
    a DATE when it is a valid 'YYYY-MM-DD', else NULL (never an error);
    name fields unchanged; the two date columns NULL."""
    return changes.conform_to_schema(updates, [
        ("driverId", F.col("driverId"), "bigint"),
        ("dob", parse_iso_date("dob"), "date"),
        ("forename", F.col("name.forename"), "string"),
        ("surname", F.col("name.surname"), "string"),
        ("createdDate", None, "date"),
        ("updatedDate", None, "date"),
    ])


def typed_updates(updates: DataFrame) -> DataFrame:
    """Conformed update rows with their delivery date kept."""
    return changes.conform_to_schema(updates, [
        ("driverId", F.col("driverId"), "bigint"),
        ("dob", parse_iso_date("dob"), "date"),
        ("forename", F.col("name.forename"), "string"),
        ("surname", F.col("name.surname"), "string"),
        ("file_date", F.col("file_date"), "string"),
    ])


def build_driver_history(spark: SparkSession, updates: DataFrame, root: str,
                         name: str | None = None) -> VersionedTable:
    """Record every delivery of ``updates`` that the typed driver table does
    not hold yet as one version. The table is created (version 0, empty) if
    it is absent; running the same deliveries again changes nothing.

    Two different rows for one driver in one delivery fail the job, also if
    they differ only in text that cannot be read."""
    if path_exists(spark, f"{root.rstrip('/')}/meta"):
        table = VersionedTable.open(spark, root)
        if name and not spark.catalog.tableExists(name):
            table.register(name)
        applied = table.history().where("version > 0").select(F.col("committed_at").alias("applied_at"))
        updates = updates.join(applied, delivery_midnight("file_date") == F.col("applied_at"), "left_anti")
        if updates.isEmpty():
            return table
    else:
        table = VersionedTable.create(spark, root, DRIVER_TABLE_SCHEMA, ["driverId"],
                                      committed_at=VERSION_ZERO_AT, name=name)
    checked = changes.fail_on_duplicate_keys(updates.distinct(), ["driverId", "file_date"],
                                             "two different rows for one driver in one delivery")
    table.apply_deliveries(typed_updates(checked), "file_date", delivery_midnight("file_date"))
    return table


def merge_delivery(spark: SparkSession, name: str, root: str, updates: DataFrame, file_date: str) -> DataFrame:
    """Merge one delivery into the driver table and read the table by name,
    with what the delivery did to each row: 'inserted', 'updated' or
    'unchanged'. Merging it again changes nothing."""
    delivery = updates.where(F.col("file_date") == file_date)
    build_driver_history(spark, delivery, root, name)
    delivered = delivery.select("driverId").distinct().withColumn("_delivered", F.lit(True))
    change = (F.when(F.col("_delivered").isNull(), "unchanged")
              .when(F.col("updatedDate").isNull(), "inserted").otherwise("updated"))
    return spark.sql(f"SELECT * FROM {name}").join(delivered, "driverId", "left").select(
        *DRIVER_TABLE_COLUMNS, change.alias("change"))


def erase_drivers(table: VersionedTable, driver_ids: DataFrame) -> None:
    """Erase drivers for good: delete them as a version of its own, then
    discard every older version at once, whatever the shortest retention."""
    table.delete_keys(driver_ids)
    table.purge(0, _dt.datetime.now(_dt.timezone.utc), allow_short_retention=True, discard_rows=True)


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, "driver_updates")


def _history(spark: SparkSession, tables_dir: str, job: str,
             name: str | None = None) -> VersionedTable:
    layout = Layout.fresh(spark, job)
    return build_driver_history(spark, _updates(spark, tables_dir),
                                layout.processed_path("drivers_versioned"), name)


# --- SQL statements of the same results ------------------------------------

_ISO_DATE_SQL = ("CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "THEN TRY_CAST(dob AS DATE) END")

CONFORM_DRIVER_UPDATES_SQL = f"""
SELECT driverId, {_ISO_DATE_SQL} AS dob, name.forename AS forename, name.surname AS surname,
       CAST(NULL AS DATE) AS createdDate, CAST(NULL AS DATE) AS updatedDate
FROM driver_updates
"""


def _merged_sql(where: str = "TRUE") -> str:
    return f"""
WITH src AS (
    SELECT DISTINCT driverId, dob, name.forename AS forename, name.surname AS surname, file_date
    FROM driver_updates WHERE {where}
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn,
           min(file_date) OVER (PARTITION BY driverId) AS first_date,
           count(*) OVER (PARTITION BY driverId) AS deliveries
    FROM src
)
SELECT driverId, {_ISO_DATE_SQL} AS dob, forename, surname,
       CAST(first_date AS DATE) AS createdDate,
       CASE WHEN deliveries > 1 THEN CAST(file_date AS DATE) END AS updatedDate
FROM ranked WHERE rn = 1
"""


MERGE_DRIVER_UPDATES_SQL = _merged_sql()
CURRENT_DRIVERS_SQL = MERGE_DRIVER_UPDATES_SQL
RESTORE_DELETED_DRIVERS_SQL = MERGE_DRIVER_UPDATES_SQL

# The default version read by time travel: half of the deliveries.
DRIVERS_AS_OF_VERSION_SQL = _merged_sql(
    "file_date <= (SELECT max(file_date) FROM (SELECT file_date FROM "
    "(SELECT DISTINCT file_date FROM driver_updates) ORDER BY file_date "
    "LIMIT (SELECT count(DISTINCT file_date) // 2 FROM driver_updates)))"
)

# The default moment read by time travel: mid-2023, after that day's midnight commit.
DEFAULT_AS_OF = _dt.datetime(2023, 6, 30, 12, 0, 0)
DRIVERS_AS_OF_TIME_SQL = _merged_sql(f"file_date <= '{DEFAULT_AS_OF:%Y-%m-%d}'")

# Every version with its operation and counts (commit times are left to tests,
# as they depend on the session time zone).
DRIVER_TABLE_HISTORY_COUNTS_SQL = """
WITH src AS (SELECT DISTINCT driverId, file_date FROM driver_updates),
firsts AS (SELECT driverId, min(file_date) AS first_date FROM src GROUP BY driverId),
versions AS (
    SELECT file_date, CAST(row_number() OVER (ORDER BY file_date) AS BIGINT) AS version
    FROM (SELECT DISTINCT file_date FROM src)
)
SELECT v.version, 'MERGE' AS operation,
       count(CASE WHEN s.file_date = f.first_date THEN 1 END) AS rows_inserted,
       count(CASE WHEN s.file_date > f.first_date THEN 1 END) AS rows_updated,
       CAST(0 AS BIGINT) AS rows_deleted
FROM src s JOIN firsts f USING (driverId) JOIN versions v USING (file_date)
GROUP BY v.version
UNION ALL SELECT 0, 'CREATE', 0, 0, 0
"""

INSERT_MISSING_DRIVERS_SQL = f"""
WITH target AS ({_merged_sql(f"file_date < '{DEFAULT_CUTOFF}'")}),
src AS (
    SELECT DISTINCT driverId, dob, name.forename AS forename, name.surname AS surname, file_date
    FROM driver_updates WHERE file_date >= '{DEFAULT_CUTOFF}'
),
first_rows AS (
    SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date) AS rn FROM src
)
SELECT * FROM target
UNION ALL
SELECT driverId, {_ISO_DATE_SQL} AS dob, forename, surname, CAST(file_date AS DATE) AS createdDate,
       CAST(NULL AS DATE) AS updatedDate
FROM first_rows WHERE rn = 1 AND driverId NOT IN (SELECT driverId FROM target)
"""

RESULT_ROWS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, position, points FROM (
    SELECT *, max(file_date) OVER (PARTITION BY raceId) AS newest_delivery FROM results
) WHERE file_date = newest_delivery
"""

RESCORE_POINTS_SQL = f"""
SELECT result_id, race_id, driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM ({RESULT_ROWS_SQL})
"""

DELETE_UNPLACED_RESULTS_SQL = f"""
SELECT * FROM ({RESULT_ROWS_SQL}) WHERE position IS NULL OR position <= 10
"""

SNAPSHOT_DRIVERS_VERSION_SQL = """
WITH v0 AS (
    SELECT driverId, dob, name.forename AS forename, name.surname AS surname FROM drivers
),
latest AS (
    SELECT driverId, dob, name.forename AS forename, name.surname AS surname,
           row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn
    FROM (SELECT DISTINCT * FROM driver_updates)
),
v1 AS (
    SELECT v0.driverId,
           CASE WHEN l.driverId IS NULL THEN v0.dob ELSE l.dob END AS dob,
           CASE WHEN l.driverId IS NULL THEN v0.forename ELSE l.forename END AS forename,
           CASE WHEN l.driverId IS NULL THEN v0.surname ELSE l.surname END AS surname
    FROM v0 LEFT JOIN latest l ON v0.driverId = l.driverId AND l.rn = 1
)
SELECT 0::BIGINT AS version, (SELECT count(*) FROM drivers) AS rows_inserted,
       0::BIGINT AS rows_updated, 0::BIGINT AS rows_deleted
UNION ALL
SELECT 1, 0, (SELECT count(*) FROM v0 JOIN v1 ON v0.driverId = v1.driverId
              WHERE v0.dob IS DISTINCT FROM v1.dob OR v0.forename IS DISTINCT FROM v1.forename
                 OR v0.surname IS DISTINCT FROM v1.surname), 0
"""


# --- queries ---------------------------------------------------------------


def conform_driver_updates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_driver_updates(_updates(spark, tables_dir))


def merge_driver_updates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every weekly delivery into the typed driver table, one version
    per delivery, and return the current state."""
    return _history(spark, tables_dir, "merge_driver_updates").read()


def _new_table_name(spark: SparkSession, layout: Layout, table: str) -> str:
    database = new_database_name("racing_processed")
    catalog.create_database(spark, database, layout.processed)
    return f"{database}.{table}"


def current_drivers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest state, read by catalog name; reading by path gives the
    same rows."""
    layout = Layout.fresh(spark, "current_drivers")
    name = _new_table_name(spark, layout, "drivers_versioned")
    build_driver_history(spark, _updates(spark, tables_dir),
                         layout.processed_path("drivers_versioned"), name)
    return spark.table(name)


def merge_next_driver_delivery_report(spark: SparkSession, tables_dir: str,
                                      file_date: str | None = None) -> DataFrame:
    """Merge one delivery (by default the latest) into the table that all
    earlier ones left, and read it by name."""
    updates = _updates(spark, tables_dir)
    if file_date is None:
        file_date = updates.agg(F.max("file_date")).first()[0]
    layout = Layout.fresh(spark, "merge_next_driver_delivery")
    name, root = _new_table_name(spark, layout, "drivers_versioned"), layout.processed_path("drivers_versioned")
    build_driver_history(spark, updates.where(F.col("file_date") < file_date), root, name)
    return merge_delivery(spark, name, root, updates, file_date)


def erase_drivers_report(spark: SparkSession, tables_dir: str, driver_ids: list[int] | None = None) -> DataFrame:
    """Erase drivers (by default the one with the smallest id) from the table
    and its history, and read what is left by name."""
    updates = _updates(spark, tables_dir)
    layout = Layout.fresh(spark, "erase_drivers")
    name = _new_table_name(spark, layout, "drivers_versioned")
    table = build_driver_history(spark, updates, layout.processed_path("drivers_versioned"), name)
    ids = (updates.agg(F.min("driverId").alias("driverId")) if driver_ids is None
           else spark.createDataFrame([(i,) for i in driver_ids], "driverId BIGINT"))
    erase_drivers(table, ids)
    return spark.table(name)


def drivers_as_of_version_report(spark: SparkSession, tables_dir: str,
                                 version: int | None = None) -> DataFrame:
    """The driver table just after ``version`` (by default half-way through
    the deliveries)."""
    table = _history(spark, tables_dir, "drivers_as_of_version")
    if version is None:
        version = table.latest_version() // 2
    return table.read(version)


def drivers_as_of_time_report(spark: SparkSession, tables_dir: str,
                              ts: _dt.datetime | None = None) -> DataFrame:
    """The driver table as it stood at ``ts`` (by default mid-2023)."""
    table = _history(spark, tables_dir, "drivers_as_of_time")
    return table.read_at(ts or DEFAULT_AS_OF)


def driver_table_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, "driver_table_history").history()


def purge_driver_history_report(spark: SparkSession, tables_dir: str,
                                retain_hours: float = DEFAULT_RETAIN_HOURS,
                                now: _dt.datetime | None = None,
                                allow_short_retention: bool = False) -> DataFrame:
    """Purge history older than the retention period (by default a year
    before the last delivery's commit), remove its rows from storage, and
    list which versions remain readable. The current state is unchanged."""
    table = _history(spark, tables_dir, "purge_driver_history")
    if now is None:
        last = table.history().select("committed_at").first()[0]
        now = last + _dt.timedelta(days=1)
    table.purge(retain_hours, now, allow_short_retention, discard_rows=True)
    return table.readable_versions()


def restore_deleted_drivers_report(spark: SparkSession, tables_dir: str,
                                   driver_ids: list[int] | None = None) -> DataFrame:
    """Delete drivers as one version, then restore them from the version
    before the delete as an insert-only version; the result equals the
    state before the delete. By default the three lowest driver ids."""
    table = _history(spark, tables_dir, "restore_deleted_drivers")
    before = table.latest_version()
    if driver_ids is None:
        driver_ids = [r[0] for r in table.read().select("driverId").orderBy("driverId").limit(3).collect()]
    keys = spark.createDataFrame([(i,) for i in driver_ids], "driverId BIGINT")
    table.delete_keys(keys)
    table.restore_missing_rows(before)
    return table.read()


def insert_missing_drivers_report(spark: SparkSession, tables_dir: str,
                                  cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Target: the merged table over deliveries before ``cutoff``. Source:
    each driver's earliest delivery on or after it. Keys absent from the
    target are inserted with their delivery date as creation date; no
    existing row changes. The insert is recorded as one version."""
    updates = _updates(spark, tables_dir)
    layout = Layout.fresh(spark, "insert_missing_drivers")
    table = build_driver_history(spark, updates.where(F.col("file_date") < cutoff),
                                 layout.processed_path("drivers_versioned"))
    later = typed_updates(updates.where(F.col("file_date") >= cutoff)).distinct()
    first = later.groupBy("driverId").agg(
        F.min_by(F.struct("dob", "forename", "surname", "file_date"), "file_date").alias("r")
    )
    source = first.select(
        "driverId", "r.dob", "r.forename", "r.surname",
        F.to_date("r.file_date").alias("createdDate"), F.lit(None).cast("date").alias("updatedDate"),
    )
    merged = changes.merge_insert_only(table.read(), source, ["driverId"])
    table.commit_state(merged, operation="INSERT")
    return table.read()


def snapshot_drivers_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version 0: drivers as delivered. Version 1: a full replacement whose
    dob and names come from each driver's latest update. Returns the
    inserted, updated and deleted counts of both versions."""
    drivers = read_raw_table(spark, tables_dir, "drivers").select(
        "driverId", "dob", F.col("name.forename").alias("forename"),
        F.col("name.surname").alias("surname"), "nationality",
    )
    layout = Layout.fresh(spark, "snapshot_drivers_version")
    table = VersionedTable.create(
        spark, layout.processed_path("drivers_snapshots"),
        "driverId BIGINT, dob STRING, forename STRING, surname STRING, nationality STRING",
        ["driverId"], initial=drivers,
    )
    latest = _updates(spark, tables_dir).distinct().groupBy("driverId").agg(
        F.max_by(F.struct("dob", "name"), "file_date").alias("u")
    )
    replaced = drivers.join(latest, "driverId", "left").select(
        "driverId",
        F.when(F.col("u").isNotNull(), F.col("u.dob")).otherwise(F.col("dob")).alias("dob"),
        F.when(F.col("u").isNotNull(), F.col("u.name.forename")).otherwise(F.col("forename")).alias("forename"),
        F.when(F.col("u").isNotNull(), F.col("u.name.surname")).otherwise(F.col("surname")).alias("surname"),
        "nationality",
    )
    table.commit_state(replaced, operation="WRITE")
    return table.history().select("version", "rows_inserted", "rows_updated", "rows_deleted")


def adopt_races_as_versioned_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the processed races dataset, adopt it as version 0 of a
    versioned table keyed by race, and read version 0 back. The original
    dataset stays readable."""
    layout = Layout.fresh(spark, "adopt_races_as_versioned")
    races_path = layout.processed_path("races")
    sinks.write_partitioned_overwrite(
        racing.processed_races(read_raw_table(spark, tables_dir, "races")), races_path, ["race_year"]
    )
    source = racing.read_processed_races(spark, races_path)
    table = VersionedTable.create(
        spark, layout.processed_path("races_versioned"),
        "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, "
        "race_timestamp TIMESTAMP, ingestion_date TIMESTAMP",
        ["race_id"], initial=source, operation="CONVERT",
        name=_new_table_name(spark, layout, "races_versioned"),
    )
    return table.read(0)


def _results_history(spark: SparkSession, tables_dir: str, job: str) -> VersionedTable:
    """Loaded results (per race, its latest delivery, repeats kept) as a
    versioned table. Rows have no unique key, so each version is stored as
    a full snapshot."""
    loaded = racing.processed_from_tables(spark, tables_dir)["results"].select(
        "result_id", "race_id", "driver_id", "position", "points"
    )
    layout = Layout.fresh(spark, job)
    return VersionedTable.create(
        spark, layout.processed_path("results_versioned"),
        "result_id BIGINT, race_id BIGINT, driver_id BIGINT, position INT, points FLOAT",
        None, initial=loaded,
    )


def rescore_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where position is at most 10, points become 11 minus position; the
    table is rewritten as one new version."""
    table = _results_history(spark, tables_dir, "rescore_points")
    updated = changes.update_rows(table.read(), F.col("position") <= 10,
                                  {"points": F.lit(11) - F.col("position")})
    table.commit_state(updated, operation="UPDATE")
    return table.read()


def delete_unplaced_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete results whose position is above 10 (unknown positions stay) as
    one new version."""
    table = _results_history(spark, tables_dir, "delete_unplaced_results")
    table.commit_state(changes.delete_rows(table.read(), F.col("position") > 10), operation="DELETE")
    return table.read()
