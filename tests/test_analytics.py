import re

import pytest
from pyspark.sql import functions as F

from strata.plans import analytics, analytics_queries as aq
from tests.conftest import assert_same, duck

CASES = [
    (aq.latest_results_report, aq.LATEST_RESULTS_SQL),
    (aq.results_per_race_report, aq.RESULTS_PER_RACE_SQL),
    (aq.driver_career_summary_report, aq.DRIVER_CAREER_SUMMARY_SQL),
    (aq.positions_gained_report, aq.POSITIONS_GAINED_SQL),
    (aq.fastest_laps_report, aq.FASTEST_LAPS_SQL),
    (aq.circuit_lap_records_report, aq.CIRCUIT_LAP_RECORDS_SQL),
    (aq.driver_race_pace_report, aq.DRIVER_RACE_PACE_SQL),
    (aq.lap_position_changes_report, aq.LAP_POSITION_CHANGES_SQL),
    (aq.lap_times_dedup_report, aq.LAP_TIMES_DEDUP_SQL),
    (aq.pit_stop_summary_report, aq.PIT_STOP_SUMMARY_SQL),
    (aq.qualifying_vs_finish_report, aq.QUALIFYING_VS_FINISH_SQL),
    (aq.season_points_progression_report, aq.SEASON_POINTS_PROGRESSION_SQL),
    (aq.championship_leader_after_race_report, aq.CHAMPIONSHIP_LEADER_AFTER_RACE_SQL),
    (aq.results_quarantine_report, aq.RESULTS_QUARANTINE_SQL),
    (aq.pit_stop_duration_check_report, aq.PIT_STOP_DURATION_CHECK_SQL),
    (aq.raw_feed_repeats_report, aq.RAW_FEED_REPEATS_SQL),
    (aq.column_null_profile_report, aq.COLUMN_NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), tables, sql)


def test_lap_time_quantiles_within_one_percent(spark, odd_dir):
    got = {r["race_id"]: r for r in aq.lap_time_quantiles_report(spark, odd_dir).collect()}
    laps = duck(odd_dir).sql(
        "SELECT raceId, list(milliseconds ORDER BY milliseconds) AS ms "
        "FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times) GROUP BY raceId"
    ).fetchall()
    assert len(got) == len(laps)
    for race, ms in laps:
        row = got[race]
        n = len(ms)
        assert row["lap_count"] == n
        for value, q in ((row["p50_ms"], 0.5), (row["p90_ms"], 0.9)):
            ranks = [i for i, v in enumerate(ms) if v == value]
            assert ranks, "quantile must be a value of the race"
            assert min(abs(i - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_distinct_drivers_within_five_percent(spark, small_dir):
    got = {r["race_year"]: r["approx_drivers"]
           for r in aq.distinct_drivers_per_season_approx_report(spark, small_dir).collect()}
    exact = dict(duck(small_dir).sql(
        "SELECT r.year, count(DISTINCT l.driverId) FROM lap_times l JOIN races r "
        "ON l.raceId = r.raceId GROUP BY r.year").fetchall())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_latest_results_keeps_redelivery(spark):
    # Race 1 is delivered twice; the second delivery lowers points.
    rows = [(1, 1, 10, 25.0, "2020-01-05"), (2, 1, 11, 18.0, "2020-01-05"),
            (1, 1, 10, 20.0, "2020-02-01"), (1, 1, 10, 20.0, "2020-02-01"),
            (3, 2, 10, 25.0, "2020-01-12")]
    df = spark.createDataFrame(rows, "resultId BIGINT, raceId BIGINT, driverId BIGINT, "
                                     "points FLOAT, file_date STRING")
    out = sorted((r["resultId"], r["points"]) for r in analytics.latest_results(df).collect())
    assert out == [(1, 20.0), (3, 25.0)]


def test_leaders_after_points_are_taken_away(spark):
    # Driver 10 leads, loses points in race 3 and wins them back in race 5; driver 12 starts late.
    points = {10: {1: 25, 2: 18, 3: -30, 5: 40}, 11: {1: 18, 2: 10, 4: 2}, 12: {4: 30}}
    clean = spark.createDataFrame([(r, d, float(p)) for d, won in points.items() for r, p in won.items()],
                                  "raceId BIGINT, driverId BIGINT, points FLOAT")
    races = spark.createDataFrame([(r, 2020, f"2020-0{r}-01") for r in range(1, 6)],
                                  "raceId BIGINT, year INT, date STRING").withColumn("date", F.to_date("date"))
    got = {tuple(r) for r in analytics.championship_leader_after_race(clean, races).collect()}
    want = set()
    for race in range(1, 6):
        totals = {d: sum(p for r, p in won.items() if r <= race) for d, won in points.items() if min(won) <= race}
        want |= {(2020, race, d, float(t)) for d, t in totals.items() if t == max(totals.values())}
    assert got == want


def test_running_sum_matches_plain_window(spark):
    from pyspark.sql import Window
    # One hot partition key holding most rows, ties in the order column, odd rows with zero values.
    rows = [("a", d, i, float(i % 3)) for i, d in enumerate(["2020-01-05", "2020-01-05", "2020-02-01",
                                                              "2020-03-09", "2020-03-09", "2020-07-01"] * 5)]
    rows += [("b", "2020-05-05", 99, 0.0), ("c", "2020-12-31", 1, 2.5)]
    df = spark.createDataFrame(rows, "k STRING, d STRING, i INT, v DOUBLE").withColumn("d", F.to_date("d"))
    got = analytics.running_sum(df, ["k"], ["d", "i"], "v", F.month("d"), "run")
    want = df.withColumn("run", F.sum("v").over(Window.partitionBy("k").orderBy("d", "i")))
    key = lambda r: (r["k"], r["d"], r["i"], r["v"], r["run"])
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_duration_parsing(spark):
    df = spark.createDataFrame([("22.100",), ("1:02.005",), ("9.5",), ("abc",), (None,), ("12:3.1",)], "d STRING")
    got = [r[0] for r in df.select(analytics.duration_ms("d")).collect()]
    assert got == [22100, 62005, 9500, None, None, 723100]


def test_running_max_matches_plain_window(spark):
    from pyspark.sql import Window
    rows = [("s", d, i, float((i * 7) % 5)) for i, d in enumerate(
        ["2020-01-05", "2020-02-01", "2020-02-09", "2020-05-01", "2020-05-20", "2020-11-01"] * 3)]
    df = spark.createDataFrame(rows, "k STRING, d STRING, i INT, v DOUBLE").withColumn("d", F.to_date("d"))
    got = analytics.running_max(df, ["k"], ["d", "i"], "v", F.month("d"), "run")
    want = df.withColumn("run", F.max("v").over(Window.partitionBy("k").orderBy("d", "i")))
    key = lambda r: (r["k"], r["d"], r["i"], r["v"], r["run"])
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_season_may_run_past_new_year(spark):
    clean = spark.createDataFrame([(1, 7, 5.0), (2, 7, 10.0), (2, 8, 12.0)], "raceId BIGINT, driverId BIGINT, points DOUBLE")
    races = spark.createDataFrame([(1, "2021-01-10"), (2, "2020-11-08")], "raceId BIGINT, date STRING").selectExpr(
        "raceId", "2020 AS year", "CAST(date AS DATE) AS date")
    totals = analytics.season_points_progression(clean, races).where("driver_id = 7").orderBy("race_date")
    assert [r.cumulative_points for r in totals.collect()] == [10.0, 15.0]
    leaders = analytics.championship_leader_after_race(clean, races).orderBy("race_id").collect()
    assert [(r.race_id, r.driver_id, r.leader_points) for r in leaders] == [(1, 7, 15.0), (2, 8, 12.0)]


def test_race_pace_drops_repeated_laps_on_both_sides_of_the_shuffle(spark, tiny_dir):
    plan = aq.driver_race_pace_report(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(raceId#\d+L?, driverId#\d+L?, lap#\d+", plan)


def test_position_changes_count_repeated_laps_once_without_grouping_by_lap(spark):
    laps = [(1, 1, 1, 5), (1, 1, 2, 4), (1, 1, 2, 4), (1, 1, 3, 6), (1, 1, 5, 1), (1, 1, 5, 1), (1, 2, 1, None), (1, 2, 2, 3)]
    changes = analytics.lap_position_changes(spark.createDataFrame(laps, "raceId long, driverId long, lap int, position int"))
    assert sorted(map(tuple, changes.collect())) == [(1, 1, 1, 1, 4), (1, 2, 0, 0, None)]
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
