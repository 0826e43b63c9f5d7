"""Loads that run again, or beside each other, keep each row exactly once."""

import os

import pytest
from pyspark.sql import functions as F

from strata.functions.text import number_in_text
from strata.layout import Layout
from strata.plans import lending, racing
from strata.plans import racing_queries as rq
from tests.conftest import assert_same



def test_appends_and_tagged_loads_share_a_table(spark, tiny_dir, scratch, monkeypatch):
    lake = Layout.under(scratch)
    raw = spark.read.parquet(os.path.join(tiny_dir, "borrowers.parquet"))
    monkeypatch.setattr(lending, "read_feed", lambda *_: raw)
    loaded = [lending.run_cleaning(spark, lake, "customer_details", delivery_id=d) for d in (None, "2024-01-01", None, "007")]
    assert loaded == [raw.count()] * 4
    assert lending.run_cleaning(spark, lake, "customer_details", delivery_id="007") == raw.count()
    table = lending.cleaned_table(spark, lake, "customer_details")
    assert table.count() == 4 * raw.count() and table.columns == lending.CUSTOMER_COLUMNS


def test_second_append_of_results_adds_nothing(spark, tiny_dir, scratch, monkeypatch):
    lake = Layout.under(scratch)
    raw = spark.read.parquet(os.path.join(tiny_dir, "results.parquet"))
    late = raw.agg(F.max("file_date")).first()[0]
    monkeypatch.setattr(racing, "read_all_deliveries", lambda *_: raw.where(F.col("file_date") < late))
    assert racing.append_results_by_race(spark, lake, "feed").count() == raw.where(F.col("file_date") < late).count()
    monkeypatch.setattr(racing, "read_all_deliveries", lambda *_: raw)
    for _ in range(2):
        assert racing.append_results_by_race(spark, lake, "feed").count() == raw.count()


def test_only_an_older_delivery_opens_the_stored_races(spark, tiny_dir, scratch, monkeypatch):
    raw = spark.read.parquet(os.path.join(tiny_dir, "results.parquet")).where("raceId IS NOT NULL")
    race = raw.first()["raceId"]
    one = raw.where(F.col("raceId") == race).drop("file_date").distinct()
    reads, read = [], racing.read_processed_results
    monkeypatch.setattr(racing, "read_processed_results", lambda *args: reads.append(1) or read(*args))
    for day, opened in (("2001-01-02", 0), ("2001-01-03", 0), ("2001-01-01", 1)):
        racing.apply_results_deliveries(spark, one.withColumn("file_date", F.lit(day)), f"{scratch}/results", "feed")
        assert len(reads) == opened
    stored = read(spark, f"{scratch}/results")
    assert [r[0] for r in stored.select("file_date").distinct().collect()] == ["2001-01-03"]


def test_only_decimal_notation_is_a_number(spark):
    texts = [" 36 ", "12.5", "-1e2", ".5", "NaN", "Infinity", "36d", "1f", "", "null", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number_in_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == [36.0, 12.5, -100.0, 0.5] + [None] * 7


@pytest.mark.parametrize("report, sql", [
    (rq.driver_points_and_races_report, rq.DRIVER_POINTS_AND_RACES_SQL),
    (rq.multi_season_driver_points_report, rq.MULTI_SEASON_DRIVER_POINTS_SQL)])
def test_season_reports_match_sql_and_filter_before_the_window(spark, small_dir, report, sql):
    df = report(spark, small_dir)
    assert_same(df, small_dir, sql)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Window"):]
    assert "LeftSemi" in below and "year" in below
