import datetime as dt
import glob
import pathlib
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.functions.dates import delivery_midnight
from strata.operators import changes
from strata.operators.history import VersionedTable, VersionError
from strata.plans import driver_history as dh
from tests.conftest import assert_same, duck, rows_of

CASES = [
    (dh.conform_driver_updates_report, dh.CONFORM_DRIVER_UPDATES_SQL),
    (dh.merge_driver_updates_report, dh.MERGE_DRIVER_UPDATES_SQL),
    (dh.current_drivers_report, dh.CURRENT_DRIVERS_SQL),
    (dh.drivers_as_of_version_report, dh.DRIVERS_AS_OF_VERSION_SQL),
    (dh.drivers_as_of_time_report, dh.DRIVERS_AS_OF_TIME_SQL),
    (dh.restore_deleted_drivers_report, dh.RESTORE_DELETED_DRIVERS_SQL),
    (dh.insert_missing_drivers_report, dh.INSERT_MISSING_DRIVERS_SQL),
    (dh.rescore_points_report, dh.RESCORE_POINTS_SQL),
    (dh.delete_unplaced_results_report, dh.DELETE_UNPLACED_RESULTS_SQL),
    (dh.snapshot_drivers_version_report, dh.SNAPSHOT_DRIVERS_VERSION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def _delivery(spark, ids, day, upper=False):
    # Hand-made drivers for the three-day merge scenario.
    rows = [(i, "1980-01-%02d" % i, ("forename%d" % i), ("surname%d" % i), day) for i in ids]
    df = spark.createDataFrame(rows, "driverId BIGINT, dob STRING, forename STRING, surname STRING, "
                                     "file_date STRING")
    if upper:
        df = df.withColumn("forename", F.upper("forename")).withColumn("surname", F.upper("surname"))
    return df.select("driverId", "dob", F.struct("forename", "surname").alias("name"), "file_date")


def test_three_day_merge_history_restore_and_purge(spark, scratch):
    root = f"{scratch}/drivers"
    table = VersionedTable.create(spark, root, dh.DRIVER_TABLE_SCHEMA, ["driverId"],
                                  committed_at=dt.datetime(2020, 1, 1))
    days = [(_delivery(spark, range(1, 11), "2021-03-21"), 1),
            (_delivery(spark, range(6, 16), "2021-03-28", upper=True), 2),
            (_delivery(spark, list(range(1, 6)) + list(range(16, 21)), "2021-04-04", upper=True), 3)]
    for df, _ in days:
        table.apply_deliveries(dh.typed_updates(df), "file_date", delivery_midnight("file_date"))
    hist = [(r["version"], r["operation"], r["rows_inserted"], r["rows_updated"], r["rows_deleted"])
            for r in table.history().collect()]
    assert hist == [(3, "MERGE", 5, 5, 0), (2, "MERGE", 5, 5, 0), (1, "MERGE", 10, 0, 0),
                    (0, "CREATE", 0, 0, 0)]
    state = table.read()
    assert state.count() == 20
    assert state.where(F.col("forename") != F.upper("forename")).count() == 0
    updated = {r["driverId"] for r in state.where(F.col("updatedDate").isNotNull()).collect()}
    assert updated == set(range(1, 11))
    assert [r["updatedDate"] for r in state.where("driverId = 1").collect()] == [dt.date(2021, 4, 4)]
    assert [r["createdDate"] for r in state.where("driverId = 1").collect()] == [dt.date(2021, 3, 21)]
    v3 = rows_of(table.read(3))
    table.delete_keys(spark.createDataFrame([(1,), (99,)], "driverId BIGINT"))
    assert table.read().count() == 19
    table.restore_missing_rows(3)
    assert rows_of(table.read()) == v3
    ops = [(r["version"], r["operation"], r["rows_inserted"], r["rows_deleted"])
           for r in table.history().limit(2).collect()]
    assert ops == [(5, "INSERT", 1, 0), (4, "DELETE", 0, 1)]
    assert table.read(1).count() == 10
    assert rows_of(table.read(5)) == v3
    with pytest.raises(VersionError):
        table.read(42)
    with pytest.raises(VersionError):
        table.purge(0, dt.datetime(2030, 1, 1))
    table.purge(0, dt.datetime(2030, 1, 1), allow_short_retention=True)
    assert rows_of(table.read()) == v3
    with pytest.raises(VersionError):
        table.read(1)
    assert table.version_at(dt.datetime(2021, 3, 30)) == 2
    with pytest.raises(VersionError):
        table.version_at(dt.datetime(2019, 12, 31))


def test_merge_rejects_conflicting_rows(spark, scratch):
    table = VersionedTable.create(spark, f"{scratch}/t", dh.DRIVER_TABLE_SCHEMA, ["driverId"])
    bad = _delivery(spark, [1], "2021-01-01").unionByName(_delivery(spark, [1], "2021-01-01", upper=True))
    with pytest.raises(Exception):
        table.apply_deliveries(dh.typed_updates(bad), "file_date", delivery_midnight("file_date"))


def test_update_and_delete_golden(spark):
    df = spark.createDataFrame([(1, 25.0), (10, 2.0), (11, 0.0), (None, 0.0)], "position INT, points FLOAT")
    up = changes.update_rows(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert [r["points"] for r in up.collect()] == [10.0, 1.0, 0.0, 0.0]
    kept = changes.delete_rows(up, F.col("position") > 10)
    assert sorted((r["position"] is None, r["position"] or 0) for r in kept.collect()) == \
        [(False, 1), (False, 10), (True, 0)]


def test_merge_upsert_keeps_created_and_stamps_updated(spark):
    target = spark.createDataFrame(
        [(1, "a", dt.date(2020, 1, 1), None), (2, "b", dt.date(2020, 1, 1), None)],
        "id BIGINT, v STRING, createdDate DATE, updatedDate DATE")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "n")], "id BIGINT, v STRING")
    out = {r["id"]: r for r in changes.merge_upsert(target, source, ["id"], ["v"],
                                                    F.lit(dt.date(2021, 5, 5))).collect()}
    assert out[1]["v"] == "a" and out[1]["updatedDate"] is None
    assert out[2]["v"] == "B" and out[2]["createdDate"] == dt.date(2020, 1, 1)
    assert out[2]["updatedDate"] == dt.date(2021, 5, 5)
    assert out[3]["createdDate"] == dt.date(2021, 5, 5) and out[3]["updatedDate"] is None
    assert out[None]["v"] == "n"
    dup = spark.createDataFrame([(2, "x"), (2, "y")], "id BIGINT, v STRING")
    with pytest.raises(Exception):
        changes.merge_upsert(target, dup, ["id"], ["v"], F.current_date()).collect()


def test_history_listing_and_time_travel(spark, tiny_dir):
    hist = dh.driver_table_history_report(spark, tiny_dir).collect()
    assert [r["version"] for r in hist] == sorted((r["version"] for r in hist), reverse=True)
    assert hist[-1]["operation"] == "CREATE" and hist[-1]["committed_at"] == dt.datetime(2020, 1, 1)
    readable = dh.purge_driver_history_report(spark, tiny_dir).collect()
    assert any(not r["readable"] for r in readable) and any(r["readable"] for r in readable)
    with pytest.raises(VersionError):
        dh.purge_driver_history_report(spark, tiny_dir, retain_hours=1)
    with pytest.raises(VersionError):
        dh.drivers_as_of_time_report(spark, tiny_dir, dt.datetime(2019, 1, 1))
    assert dh.drivers_as_of_time_report(spark, tiny_dir).count() > 0


def test_adopt_races(spark, tiny_dir):
    from strata.plans import racing
    got = dh.adopt_races_as_versioned_report(spark, tiny_dir)
    want = racing.processed_races(spark.read.parquet(f"{tiny_dir}/races.parquet"))
    assert rows_of(got.drop("ingestion_date")) == rows_of(want.drop("ingestion_date"))


def test_commit_rejects_duplicate_keys(spark, scratch):
    table = VersionedTable.create(spark, f"{scratch}/dups", "id BIGINT, v STRING", ["id"])
    with pytest.raises(Exception):
        table.commit_state(spark.createDataFrame([(1, "a"), (1, "b")], "id BIGINT, v STRING"))
    with pytest.raises(Exception):
        table.insert_rows(spark.createDataFrame([(2, "a"), (2, "b")], "id BIGINT, v STRING"))
    table.commit_state(spark.createDataFrame([(1, "a"), (2, None)], "id BIGINT, v STRING"))
    table.commit_state(spark.createDataFrame([(2, None), (3, "c")], "id BIGINT, v STRING"))
    last = table.history().first()
    assert (last["rows_inserted"], last["rows_updated"], last["rows_deleted"]) == (1, 0, 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(2, None), (3, "c")]


def test_history_matches_sql(spark, odd_dir):
    hist = dh.driver_table_history_report(spark, odd_dir)
    assert_same(hist.drop("committed_at"), odd_dir, dh.DRIVER_TABLE_HISTORY_COUNTS_SQL)
    times = {r["version"]: r["committed_at"] for r in hist.collect()}
    dates = sorted({r[0] for r in spark.read.parquet(f"{odd_dir}/driver_updates.parquet")
                    .select("file_date").distinct().collect()})
    assert times[0] == dt.datetime(2020, 1, 1)
    assert [times[v + 1] for v in range(len(dates))] == [dt.datetime.fromisoformat(d) for d in dates]


def _updates(spark, rows):
    """Made-up driver updates."""
    return spark.createDataFrame([(i, dob, ("Ann", surname), day) for i, dob, surname, day in rows],
                                 "driverId BIGINT, dob STRING, name STRUCT<forename: STRING, surname: STRING>, file_date STRING")


def test_replayed_deliveries_add_no_version(spark, scratch):
    first = [(1, "1990-01-01", "Lee", "2024-01-07"), (2, None, "Roe", "2024-01-07"), (1, "1990-01-01", "Poe", "2024-01-14")]
    for _ in range(2):
        assert dh.build_driver_history(spark, _updates(spark, first), f"{scratch}/t").latest_version() == 2
    table = dh.build_driver_history(spark, _updates(spark, first + [(3, None, "Day", "2024-01-21")]), f"{scratch}/t")
    assert table.latest_version() == 3
    assert {r.driverId: r.surname for r in table.read().collect()} == {1: "Poe", 2: "Roe", 3: "Day"}


def test_rows_that_differ_in_unreadable_text_conflict(spark, scratch):
    rows = [(1, "31/31/1990", "Lee", "2024-01-07"), (1, "soon", "Lee", "2024-01-07")]
    with pytest.raises(Exception, match="two different rows"):
        dh.build_driver_history(spark, _updates(spark, rows), f"{scratch}/t")


def test_commit_times_are_in_the_session_time_zone(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = VersionedTable.create(spark, f"{scratch}/t", "id BIGINT", ["id"], committed_at=dt.datetime(2020, 1, 1))
        assert table.history().select(F.col("committed_at").cast("string")).first()[0] == "2020-01-01 00:00:00"
        assert table.version_at(dt.datetime(2020, 1, 1)) == 0
        with pytest.raises(VersionError):
            table.version_at(dt.datetime(2019, 12, 31, 23))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_history_counts_rows_of_a_table_without_keys(spark, scratch):
    rows = spark.range(10)
    table = VersionedTable.create(spark, f"{scratch}/t", "id BIGINT", None, initial=rows)
    table.commit_state(rows.where("id < 3"))
    newest = table.history().first()
    assert (newest.rows_inserted, newest.rows_deleted) == (0, 7)


def _stored_text(root):
    """Every value in the table's Parquet files, as one text."""
    files = pathlib.Path(root).rglob("*.parquet")
    return " ".join(str(pq.ParquetFile(f).read().to_pylist()) for f in files)


def test_erased_drivers_leave_every_file(spark, scratch):
    rows = [(1, None, "Lee", "2024-01-07"), (2, None, "Roe", "2024-01-07"), (1, None, "Leigh", "2024-01-14"),
            (3, None, "Day", "2024-01-21")]
    spark.sql("CREATE DATABASE IF NOT EXISTS erasure")
    name = f"erasure.drivers_{uuid.uuid4().hex}"
    table = dh.build_driver_history(spark, _updates(spark, rows), f"{scratch}/t", name)
    assert rows_of(spark.table(name)) == rows_of(table.read())
    assert "Leigh" in _stored_text(table.root)
    kept = rows_of(table.read().where("driverId <> 1"))
    for _ in range(2):
        dh.erase_drivers(table, spark.createDataFrame([(1,), (99,)], "driverId BIGINT"))
        assert rows_of(spark.table(name)) == rows_of(VersionedTable.open(spark, name).read()) == kept
        text = _stored_text(table.root)
        assert "Lee" not in text and "Leigh" not in text and "'driverId': 1," not in text and "Roe" in text
        with pytest.raises(VersionError):
            table.read(table.latest_version() - 1)
    dh.erase_drivers(table, spark.createDataFrame([(2,), (3,)], "driverId BIGINT"))
    assert spark.table(name).count() == table.read().count() == 0


def test_purge_discards_superseded_rows_on_request(spark, scratch):
    days = [f"2024-01-{d:02d}" for d in (7, 14, 21)]
    table = dh.build_driver_history(spark, _updates(spark, [(i, None, d, d) for d in days for i in (1, 2)]), f"{scratch}/t")
    before, changes_before = rows_of(table.read()), table._changes().count()
    table.purge(200, dt.datetime(2024, 2, 1), discard_rows=False)
    assert table._changes().count() == changes_before == 6
    table.purge(200, dt.datetime(2024, 2, 1), discard_rows=True)
    assert table._changes().count() == 2
    assert rows_of(table.read()) == before


def test_purge_report_frees_storage(spark, tiny_dir):
    """The files of versions that can't be read any more hold no driver."""
    root = f"{spark.conf.get('spark.checkpoint.dir')}/strata-runs"
    earlier = set(glob.glob(f"{root}/purge_driver_history*"))
    unreadable = {r.version for r in dh.purge_driver_history_report(spark, tiny_dir).where("NOT readable").collect()}
    run, = set(glob.glob(f"{root}/purge_driver_history*")) - earlier
    folders = [f for f in glob.glob(f"{run}/**/_version=*", recursive=True) if int(f.rpartition("=")[2]) in unreadable]
    assert len(folders) == len(unreadable) > 0
    assert spark.read.parquet(*folders).where("driverId IS NOT NULL").count() == 0


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_merge_next_delivery(spark, request, which):
    tables = request.getfixturevalue(which)
    got = dh.merge_next_driver_delivery_report(spark, tables)
    assert_same(got, tables, dh.MERGE_DRIVER_UPDATES_SQL, dh.DRIVER_TABLE_COLUMNS)
    last, sizes = duck(tables).sql(
        "SELECT max(file_date), count(DISTINCT driverId) FROM driver_updates "
        "WHERE file_date = (SELECT max(file_date) FROM driver_updates)").fetchall()[0]
    assert got.where("change <> 'unchanged'").count() == sizes
    day = dt.date.fromisoformat(str(last))
    assert all((r["createdDate"] if r["change"] == "inserted" else r["updatedDate"]) == day
               for r in got.where("change <> 'unchanged'").collect())


def test_conflicting_delivery_leaves_the_table_as_it_was(spark, scratch):
    table = dh.build_driver_history(spark, _updates(spark, [(1, None, "Lee", "2024-01-07")]), f"{scratch}/t")
    bad = [(1, None, "Poe", "2024-01-14"), (1, None, "Roe", "2024-01-14")]
    with pytest.raises(Exception, match="two different rows"):
        dh.build_driver_history(spark, _updates(spark, bad), f"{scratch}/t")
    reopened = VersionedTable.open(spark, table.root)
    assert reopened.latest_version() == 1
    assert [r["surname"] for r in reopened.read().collect()] == ["Lee"]
