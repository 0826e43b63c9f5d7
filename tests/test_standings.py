import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import racing, racing_queries as rq
from tests.conftest import assert_same

NOW = dt.datetime(2024, 1, 1, 12, 0, 0)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_race_results_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    rr = racing.race_results_from_tables(spark, tables, now=NOW)
    assert rr.columns == racing.RACE_RESULTS_COLUMNS
    assert_same(rr.drop("created_date"), tables, rq.RACE_RESULTS_SQL)


@pytest.mark.parametrize("which", ["tiny_dir", "small_dir", "odd_dir"])
def test_driver_standings_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    df = racing.driver_standings(racing.race_results_from_tables(spark, tables))
    assert_same(df, tables, rq.DRIVER_STANDINGS_SQL)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_constructor_standings_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    df = racing.constructor_standings(racing.race_results_from_tables(spark, tables))
    assert_same(df, tables, rq.CONSTRUCTOR_STANDINGS_SQL)


def test_standings_tie_break_golden(spark):
    # Five drivers in one season; points tie at 20 for three of them.
    rows = [
        ("A", 1, 20.0), ("A", None, 0.0),
        ("B", 2, 12.0), ("B", 3, 8.0),
        ("C", 3, 8.0), ("C", 2, 12.0),
        ("D", 4, 5.0),
        ("E", None, None),
    ]
    rr = spark.createDataFrame(
        [(2020, n, "X", "T", p, pts) for n, p, pts in rows],
        "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, "
        "position INT, points FLOAT",
    )
    asc = {r["driver_name"]: (r["total_points"], r["wins"], r["rank"])
           for r in racing.driver_standings(rr).collect()}
    assert asc == {"A": (20.0, 1, 3), "B": (20.0, 0, 1), "C": (20.0, 0, 1),
                   "D": (5.0, 0, 4), "E": (None, 0, 5)}
    desc = {r["driver_name"]: r["rank"] for r in racing.driver_standings(rr, "desc").collect()}
    assert desc == {"A": 1, "B": 2, "C": 2, "D": 4, "E": 5}


def test_standings_written_once(spark, tiny_dir):
    df = rq.standings_write_once_report(spark, tiny_dir)
    assert_same(df, tiny_dir, rq.DRIVER_STANDINGS_SQL)


def test_join_drops_orphans_and_multiplies_duplicates(spark):
    results = spark.createDataFrame(
        [(1, 10, 100, 1, 5, "1:00", 10.0, 1), (1, 11, 100, 2, 5, None, 8.0, 2),
         (1, None, 100, 3, 5, None, 6.0, 3), (2, 10, 100, 1, 5, None, 10.0, 1)],
        "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, grid INT, fastest_lap INT, "
        "time STRING, points FLOAT, position INT",
    )
    races = spark.createDataFrame(
        [(1, 2020, "R1", 5, None), (2, 2020, "R2", 99, None)],
        "race_id BIGINT, race_year INT, name STRING, circuit_id BIGINT, race_timestamp TIMESTAMP",
    )
    circuits = spark.createDataFrame([(5, "Town")], "circuit_id BIGINT, location STRING")
    # Made-up driver rows: driver 10 is delivered twice; driver 11 is unknown.
    drivers = spark.createDataFrame(
        [(10, "Ann Lee", 7, "X"), (10, "Ann Lee", 7, "X")],
        "driver_id BIGINT, name STRING, number INT, nationality STRING",
    )
    constructors = spark.createDataFrame([(100, "Team")], "constructor_id BIGINT, name STRING")
    rr = racing.race_results(results, races, circuits, drivers, constructors)
    # Race 2 has an unknown circuit; driver 11 and the NULL driver drop out.
    assert rr.count() == 2
    assert {r["race_name"] for r in rr.collect()} == {"R1"}


def test_season_races_reads_one_partition(spark, odd_dir):
    df = rq.season_races_report(spark, odd_dir)
    assert df.columns == ["race_id", "race_year", "round", "circuit_id", "name", "race_timestamp",
                          "ingestion_date"]
    assert_same(df.select("race_id", "race_year", "round", "circuit_id", "name"), odd_dir,
                rq.SEASON_RACES_SQL_TEMPLATE.format(race_year=rq.DEFAULT_SEASON))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(race_year" in plan and "= 2020)" in plan


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_circuits_with_season_races(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(rq.circuits_with_season_races_report(spark, tables), tables,
                rq.CIRCUITS_WITH_SEASON_RACES_SQL)


def test_rank_by_key_counts_equals_window_rank(spark):
    from pyspark.sql import Window
    rows = [(y, i, p, w) for y in (2019, 2020) for i, (p, w) in enumerate(
        [(10.0, 1), (10.0, 0), (10.0, 0), (None, 0), (None, 2), (3.5, 0), (0.0, 0), (-0.0, 1), (25.0, 3)])]
    df = spark.createDataFrame(rows, "race_year INT, id INT, total_points DOUBLE, wins BIGINT")
    order = [F.col("total_points").desc_nulls_last(), F.col("wins").asc()]
    got = racing.rank_by_key_counts(df, "race_year", ["total_points", "wins"], order)
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("race_year").orderBy(*order)))
    key = lambda r: (r["race_year"], r["id"], r["rank"])
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
