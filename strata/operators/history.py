"""Versioned tables in plain Parquet: numbered, timestamped versions that
can be read back, listed, restored and purged.

A keyed table stores, under its root folder:

* ``changes/`` - change rows: the business columns plus ``_op`` ('upsert'
  or 'delete'), partitioned by ``_version``. A version holds only the keys
  it changed. A row with ``_op`` 'marker' holds no data; it keeps the files
  readable where a version has no rows.
* ``log/``     - one audit row per version: time, operation and the rows
  inserted, updated and deleted.
* ``meta/``    - the key columns and column types.
* ``purge/``   - after a purge, the oldest version still readable.

The state at version v is, per key, the newest change at or before v,
unless that change is a delete: one aggregation by key (``max_by`` with
partial aggregation), whose groups hold at most one row per version. A
table without keys stores every version as a full snapshot instead. A table
registered in the catalog is a view of its latest state.

Writes go change rows first (replacing that version's partition, so a
retry rewrites rather than duplicates), audit row last; readers ignore
versions without an audit row. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.changes import fail_on_duplicate_keys
from strata.session import path_exists
from strata.sources.sinks import write_parallelism

LOG_SCHEMA = (
    "version BIGINT, committed_at TIMESTAMP, operation STRING, rows_inserted BIGINT, "
    "rows_updated BIGINT, rows_deleted BIGINT"
)
MIN_RETENTION_HOURS = 168


class VersionError(RuntimeError):
    """A version that does not exist or is no longer readable."""


def moment(ts: _dt.datetime) -> Column:
    """A time as a column. One without a zone is a wall-clock time in the
    session's time zone, whatever the machine's."""
    return F.lit(ts) if ts.tzinfo else F.lit(ts.isoformat(sep=" ")).cast("timestamp")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] | None,
                 schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys) if keys else []
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        # Latest version this object has committed (one writer at a time).
        self._latest: int | None = None

    # -- layout -------------------------------------------------------------

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def purge_path(self) -> str:
        return f"{self.root}/purge"

    # -- creation and lookup ------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, root: str, schema: StructType | str,
               keys: Sequence[str] | None, initial: DataFrame | None = None,
               committed_at: _dt.datetime | None = None, operation: str = "CREATE",
               name: str | None = None) -> "VersionedTable":
        """Start a history: version 0 holds ``initial`` (or nothing)."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if path_exists(spark, f"{root.rstrip('/')}/meta"):
            raise VersionError(f"a versioned table already exists at {root}")
        table = cls(spark, root, keys, schema)
        meta = json.dumps({"keys": table.keys, "schema": schema.json()})
        spark.createDataFrame([(meta,)], "meta STRING").write.mode("errorifexists").parquet(
            f"{table.root}/meta"
        )
        rows = initial if initial is not None else spark.createDataFrame([], schema)
        rows = rows.select(*table.columns, F.lit("upsert").alias("_op"))
        first = table._markers(spark.range(1).select(F.lit(0).alias("_version")))
        inserted = table._write_changes(rows.unionByName(first.drop("_version")), 0)
        table._log(0, committed_at, operation, inserted, 0, 0)
        if name:
            table.register(name)
        return table

    @classmethod
    def open(cls, spark: SparkSession, name_or_path: str) -> "VersionedTable":
        """Open by storage path, or by a catalog name registered with
        :meth:`register`."""
        root = name_or_path
        if not path_exists(spark, f"{root.rstrip('/')}/meta") and spark.catalog.tableExists(name_or_path):
            props = {r["key"]: r["value"] for r in
                     spark.sql(f"SHOW TBLPROPERTIES {name_or_path}").collect()}
            root = props["strata.versioned.root"]
        meta = json.loads(spark.read.parquet(f"{root.rstrip('/')}/meta").first()["meta"])
        return cls(spark, root, meta["keys"], StructType.fromJson(json.loads(meta["schema"])))

    def register(self, name: str) -> None:
        """Register the table in the catalog as a view of its latest state,
        so SQL can read it by name and :meth:`open` can find it."""
        def files(path: str) -> str:
            return "parquet.`" + path.replace("`", "``") + "`"

        def typed(source: str, columns: Sequence[str]) -> str:
            return ", ".join(f"CAST({source}`{c}` AS {self.schema[c].dataType.simpleString()}) AS `{c}`"
                             for c in columns)

        logged = f"(SELECT max(version) FROM {files(self.log_path)})"
        changes = f"FROM {files(self.changes_path)} WHERE _op <> 'marker' AND _version"
        if self.keys:
            keys = ", ".join(f"`{k}`" for k in self.keys)
            row = ", ".join(f"`{c}`" for c in [*self.columns, "_op"])
            query = (f"SELECT {typed('_row.', self.columns)} FROM (SELECT max_by(struct({row}), _version) AS _row "
                     f"{changes} <= {logged} GROUP BY {keys}) WHERE _row._op = 'upsert'")
        else:
            query = f"SELECT {typed('', self.columns)} {changes} = {logged}"
        root = self.root.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('strata.versioned.root' = '{root}') AS {query}")

    # -- log ----------------------------------------------------------------

    def history(self) -> DataFrame:
        """One row per version, newest first."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).orderBy(F.col("version").desc())

    def latest_version(self) -> int:
        if self._latest is not None:
            return self._latest
        v = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).agg(F.max("version")).first()[0]
        if v is None:
            raise VersionError(f"no versions recorded at {self.root}")
        return int(v)

    def oldest_readable(self) -> int:
        if not path_exists(self.spark, self.purge_path):
            return 0
        return int(self.spark.read.parquet(self.purge_path).agg(F.max("oldest_readable")).first()[0])

    def _log(self, version: int, committed_at, operation: str, inserted: int, updated: int,
             deleted: int) -> None:
        when = F.current_timestamp() if committed_at is None else moment(committed_at)
        counts = self.spark.createDataFrame(
            [(version, operation, inserted, updated, deleted)],
            "version BIGINT, operation STRING, rows_inserted BIGINT, rows_updated BIGINT, rows_deleted BIGINT")
        self._log_frame(counts.withColumn("committed_at", when))
        self._latest = version

    def _log_frame(self, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(LOG_SCHEMA)]).write.mode(
            "append").parquet(self.log_path)

    # -- writing ------------------------------------------------------------

    def _write_changes(self, rows: DataFrame, version: int | None = None, count: bool = True) -> int:
        """Write change rows (with ``_op`` and, when ``version`` is None, a
        ``_version`` column), replacing the partitions of the versions
        written. Returns the number of rows written."""
        if version is not None:
            rows = rows.withColumn("_version", F.lit(version).cast("bigint"))
        rows = rows.select(*self.columns, "_op", "_version")
        if self.keys:
            # Range-partition on (version, key): a large version is split
            # across tasks, and each task holds a contiguous run of versions,
            # so few small files are written per version.
            rows = rows.repartitionByRange(write_parallelism(rows), "_version", *self.keys)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_version").parquet(
            self.changes_path)
        return self._count_written(version) if count else 0

    def _write_snapshot(self, rows: DataFrame, version: int) -> int:
        return self._write_changes(rows.select(*self.columns, F.lit("upsert").alias("_op")), version)

    def _markers(self, versions: DataFrame) -> DataFrame:
        """One row without data for each ``_version`` given."""
        return versions.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                               F.lit("marker").alias("_op"), F.col("_version").cast("bigint").alias("_version"))

    def _count_written(self, version: int | None) -> int:
        if version is None:
            return 0
        return self._changes().where(F.col("_version") == version).count()

    def _changes(self) -> DataFrame:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        return self.spark.read.schema(f"{ddl}, _op STRING, _version BIGINT").parquet(self.changes_path).where(
            F.col("_op") != "marker")

    # -- reading ------------------------------------------------------------

    def check_version(self, version: int) -> None:
        recorded = (
            self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            .where(F.col("version") == F.lit(version)).limit(1).count()
        )
        if not recorded:
            raise VersionError(f"version {version} does not exist")
        if version < self.oldest_readable():
            raise VersionError(f"version {version} was purged and can no longer be read")

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it stood just after ``version`` (latest if None)."""
        if version is None:
            version = self.latest_version()
        self.check_version(version)
        if not self.keys:
            return self._changes().where(F.col("_version") == version).select(*self.columns)
        changes = self._changes().where(F.col("_version") <= version)
        payload = [c for c in self.columns if c not in self.keys]
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(*payload, "_op"), "_version").alias("_row")
        )
        return latest.where(F.col("_row._op") == "upsert").select(
            *self.keys, *[F.col(f"_row.{c}").alias(c) for c in payload]
        ).select(*self.columns)

    def version_at(self, ts: _dt.datetime) -> int:
        """The last version committed at or before ``ts``."""
        v = (
            self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
            .where(F.col("committed_at") <= moment(ts))
            .agg(F.max("version")).first()[0]
        )
        if v is None:
            raise VersionError(f"no version was committed at or before {ts}")
        return int(v)

    def read_at(self, ts: _dt.datetime) -> DataFrame:
        return self.read(self.version_at(ts))

    # -- changing -----------------------------------------------------------

    def _next_version(self) -> int:
        return self.latest_version() + 1

    def commit_state(self, new_state: DataFrame, operation: str = "WRITE",
                     committed_at: _dt.datetime | None = None) -> int:
        """Record ``new_state`` as the next version (a full replacement) and
        return the version number. For a keyed table only the difference is
        stored: rows inserted, rows whose values changed (two NULLs count as
        equal) and keys deleted."""
        version = self._next_version()
        if not self.keys:
            self._write_snapshot(new_state, version)
            old, new = self.read(version - 1), self._changes().where(F.col("_version") == version).select(*self.columns)
            self._log(version, committed_at, operation, new.exceptAll(old).count(), 0, old.exceptAll(new).count())
            return version
        old = self.read().withColumn("_in_old", F.lit(True)).alias("o")
        new = fail_on_duplicate_keys(new_state.select(*self.columns), self.keys,
                                     "the new state has two rows for one key")
        new = new.withColumn("_in_new", F.lit(True)).alias("n")
        cond = None
        for k in self.keys:
            c = F.col(f"o.{k}") == F.col(f"n.{k}")
            cond = c if cond is None else cond & c
        joined = old.join(new, cond, "full_outer")
        in_o, in_n = F.col("o._in_old").isNotNull(), F.col("n._in_new").isNotNull()
        payload = [c for c in self.columns if c not in self.keys]
        differs = F.lit(False)
        for c in payload:
            differs = differs | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        kind = (F.when(in_n & ~in_o, "insert").when(in_n & in_o & differs, "update")
                .when(in_o & ~in_n, "delete"))
        diff = joined.select(
            *[F.when(in_n, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) if c in self.keys
              else F.when(in_n, F.col(f"n.{c}")).alias(c) for c in self.columns],
            kind.alias("_kind"),
        ).where(F.col("_kind").isNotNull())
        rows = diff.withColumn("_op", F.when(F.col("_kind") == "delete", "delete").otherwise("upsert"))
        self._write_changes(rows.drop("_kind"), version)
        counts = self._changes().where(F.col("_version") == version).join(
            self.read(version - 1).select(*self.keys).withColumn("_was", F.lit(True)), self.keys, "left"
        ).agg(
            F.count(F.when((F.col("_op") == "upsert") & F.col("_was").isNull(), 1)).alias("i"),
            F.count(F.when((F.col("_op") == "upsert") & F.col("_was").isNotNull(), 1)).alias("u"),
            F.count(F.when(F.col("_op") == "delete", 1)).alias("d"),
        ).first()
        self._log(version, committed_at, operation, counts["i"], counts["u"], counts["d"])
        return version

    def delete_keys(self, keys_df: DataFrame, committed_at: _dt.datetime | None = None) -> int:
        """Delete the given keys that exist, as one version ('DELETE')."""
        version = self._next_version()
        current = self.read().select(*self.keys)
        gone = current.join(keys_df.select(*self.keys).distinct(), self.keys, "inner")
        rows = gone.select(
            *[F.col(c) if c in self.keys else F.lit(None).cast(self.schema[c].dataType).alias(c)
              for c in self.columns],
            F.lit("delete").alias("_op"),
        )
        n = self._write_changes(rows, version)
        self._log(version, committed_at, "DELETE", 0, 0, n)
        return version

    def insert_rows(self, rows: DataFrame, operation: str = "INSERT",
                    committed_at: _dt.datetime | None = None) -> int:
        """Append rows whose keys are absent, as one version. A key that is
        already present is an error."""
        version = self._next_version()
        present = self.read().select(*self.keys).withColumn("_present", F.lit(True))
        unique = fail_on_duplicate_keys(rows.select(*self.columns), self.keys,
                                        "two inserted rows share one key")
        checked = unique.join(present, self.keys, "left").withColumn(
            self.keys[0],
            F.when(F.col("_present").isNotNull(),
                   F.raise_error(F.lit("insert would duplicate an existing key")))
            .otherwise(F.col(self.keys[0])),
        ).drop("_present")
        n = self._write_changes(checked.withColumn("_op", F.lit("upsert")), version)
        self._log(version, committed_at, operation, n, 0, 0)
        return version

    def restore_missing_rows(self, version: int, committed_at: _dt.datetime | None = None) -> int:
        """Bring back rows of ``version`` whose key is absent now, without
        undoing anything else, as one insert-only version."""
        old = self.read(version)
        missing = old.join(self.read().select(*self.keys), self.keys, "left_anti")
        return self.insert_rows(missing, "INSERT", committed_at)

    def apply_deliveries(self, updates: DataFrame, delivery_col: str, when: Column,
                         created_col: str = "createdDate", updated_col: str = "updatedDate") -> int:
        """Upsert any number of dated deliveries, one version per delivery in
        ascending order, computed in one pass instead of one merge each.

        ``updates`` holds the business columns other than the two date
        columns, plus ``delivery_col``; ``when`` gives a delivery's commit
        time from ``delivery_col``. Exact repeats count once; two different
        rows for one key in one delivery fail the job. In the version that
        first brings a key, it gets ``created_col`` = the delivery date and a
        NULL ``updated_col``; later versions keep ``created_col`` and set
        ``updated_col`` to their delivery date. Returns the last version.
        """
        base = self.latest_version()
        payload = [c for c in self.columns if c not in self.keys and c not in (created_col, updated_col)]
        src = updates.select(*self.keys, *payload, delivery_col).distinct()
        per_delivery = Window.partitionBy(*self.keys, delivery_col)
        src = src.withColumn(
            self.keys[0],
            F.when(F.count(F.lit(1)).over(per_delivery) > 1,
                   F.raise_error(F.lit("two different rows for one key in one delivery")))
            .otherwise(F.col(self.keys[0])),
        )
        # Version numbers: one per delivery, from the (small) set of deliveries.
        deliveries = src.select(delivery_col).distinct().withColumn(
            "_version", F.row_number().over(Window.orderBy(delivery_col)) + F.lit(base)
        ).withColumns({"_day": F.to_date(when), "_committed_at": when.cast("timestamp")})
        dated = src.join(deliveries, delivery_col, "inner")
        existing = self.read().select(*self.keys, F.col(created_col).alias("_created_before"),
                                      F.lit(True).alias("_existed"))
        dated = dated.join(existing, self.keys, "left")
        per_key = Window.partitionBy(*self.keys)
        first_version = F.min("_version").over(per_key)
        is_new = F.col("_existed").isNull() & (F.col("_version") == first_version)
        first_day = F.min_by("_day", "_version").over(per_key)
        rows = dated.select(
            *self.keys, *payload,
            F.coalesce(F.col("_created_before"), first_day).alias(created_col),
            F.when(is_new, F.lit(None)).otherwise(F.col("_day")).alias(updated_col),
            F.lit("upsert").alias("_op"),
            "_version",
            is_new.alias("_is_new"),
            "_committed_at",
        )
        rows = rows.select(
            *[F.col(c).cast(self.schema[c].dataType).alias(c) for c in self.columns],
            "_op", "_version", "_is_new", "_committed_at",
        )
        # Stage the change rows once; the change partitions and the audit
        # rows are both written from the staged copy.
        staged = f"{self.root}/staging/deliveries-{base + 1}"
        rows.write.mode("overwrite").parquet(staged)
        rows = self.spark.read.parquet(staged)
        self._write_changes(rows.drop("_is_new", "_committed_at"))
        log = rows.groupBy("_version").agg(
            F.first("_committed_at").alias("committed_at"),
            F.count(F.when(F.col("_is_new"), 1)).alias("rows_inserted"),
            F.count(F.when(~F.col("_is_new"), 1)).alias("rows_updated"),
        )
        self._log_frame(log.select(
            F.col("_version").alias("version"), "committed_at",
            F.lit("MERGE").alias("operation"), "rows_inserted", "rows_updated",
            F.lit(0).cast("bigint").alias("rows_deleted"),
        ))
        last = rows.agg(F.max("_version")).first()[0]
        self._latest = int(last) if last is not None else base
        # Empty the staged copy, so that rows are stored only as changes.
        self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(staged)
        return self._latest

    def purge(self, retain_hours: float, now: _dt.datetime, allow_short_retention: bool = False,
              discard_rows: bool = False) -> int:
        """End the history before the retention horizon while keeping the
        current state readable. The last version committed at or before the
        horizon, and every later one, stay readable; earlier ones fail to
        read. Returns that oldest readable version.

        With ``discard_rows`` the superseded rows also leave the table's
        files. Each step keeps the state right, so a purge that stopped
        part-way can be run again."""
        if retain_hours < MIN_RETENTION_HOURS and not allow_short_retention:
            raise VersionError(
                f"retention of {retain_hours} hours is under {MIN_RETENTION_HOURS}; "
                "pass allow_short_retention=True to purge anyway"
            )
        horizon = now - _dt.timedelta(hours=retain_hours)
        try:
            keep_from = self.version_at(horizon)
        except VersionError:
            return self.oldest_readable()
        oldest = self.oldest_readable()
        if keep_from > oldest:
            self.spark.range(1).select(
                F.lit(keep_from).cast("bigint").alias("oldest_readable"), moment(now).alias("purged_at")
            ).write.mode("append").parquet(self.purge_path)
            oldest = keep_from
        if discard_rows:
            self._discard_before(oldest)
        return oldest

    def _discard_before(self, version: int) -> None:
        """Make ``version`` hold the whole state and overwrite every earlier
        version with a marker. Deletes stay until the rows they hide are gone."""
        if self.keys:
            latest = self._changes().where(F.col("_version") <= version).groupBy(*self.keys).agg(
                F.max_by(F.struct(*self.columns, "_op"), "_version").alias("_row")).select("_row.*")
            self._write_changes(latest, version, count=False)
        earlier = self._changes().where(F.col("_version") < version).select("_version").distinct()
        self._write_changes(self._markers(earlier), count=False)
        if self.keys:
            # A marker keeps the version's files readable if no row is left.
            marker = self._markers(self.spark.range(1).select(F.lit(version).alias("_version")))
            state = self._changes().where((F.col("_version") == version) & (F.col("_op") == "upsert"))
            self._write_changes(state.unionByName(marker), count=False)

    def readable_versions(self) -> DataFrame:
        """Every recorded version with whether it can still be read."""
        oldest = self.oldest_readable()
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).select(
            "version", (F.col("version") >= F.lit(oldest)).alias("readable")
        )
