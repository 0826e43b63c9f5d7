import pytest

from strata.plans import race_comparisons as rc
from tests.conftest import assert_same

CASES = [
    (rc.teammate_head_to_head_report, rc.TEAMMATE_HEAD_TO_HEAD_SQL),
    (rc.laps_during_stops_report, rc.LAPS_DURING_STOPS_SQL),
    (rc.race_gap_chart_report, rc.RACE_GAP_CHART_SQL),
    (rc.retirement_curve_report, rc.RETIREMENT_CURVE_SQL),
    (rc.standings_by_level_report, rc.STANDINGS_BY_LEVEL_SQL),
]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), tables, sql)


def test_too_many_teammates_fail(spark):
    clean = spark.range(4).selectExpr("1L raceId", "5L constructorId", "id driverId", "int(id) positionOrder")
    races = spark.createDataFrame([(1, 2020)], "raceId BIGINT, year INT")
    assert rc.teammate_head_to_head(clean, races, most_cars=4).count() == 6
    with pytest.raises(Exception, match="more than 3 drivers"):
        rc.teammate_head_to_head(clean, races, most_cars=3).count()


def test_long_stops_count_each_lap_once(spark):
    """Made-up laps of 100 s, and a stop that lasts for three of them."""
    laps = spark.createDataFrame([(1, d, n, 100_000) for d in (1, 2) for n in range(1, 6)],
                                 "raceId BIGINT, driverId BIGINT, lap INT, milliseconds INT")
    stops = spark.createDataFrame([(1, 1, 1, 4, 300_000), (1, 1, 2, 0, 20_000), (1, 9, 1, 3, 5)],
                                  "raceId BIGINT, driverId BIGINT, stop INT, lap INT, milliseconds INT")
    found = rc.laps_during_stops(stops, laps, bin_ms=7_000)
    assert {(r.driver_id, r.stop): (r.other_laps, r.mean_lap_ms) for r in found.collect()} == {
        (1, 1): (3, 100_000.0), (1, 2): (0, None), (9, 1): (0, None)}


def test_missing_names_differ_from_subtotals(spark):
    rows = [(2020, None, "A", None, 5.0, 1), (2020, "T", "A", None, None, 2)]
    results = spark.createDataFrame(rows, "race_year INT, team STRING, driver_name STRING, driver_nationality STRING, "
                                          "points DOUBLE, position INT")
    got = rc.standings_by_level(results)
    assert got.count() == 2 + 2 + 1 + 1 + 2 + 2 + 1 + 1
    assert {(r.level, r.total_points, r.wins) for r in got.where("team IS NULL AND race_year IS NULL").collect()} == {
        ("team", 5.0, 1), ("driver", 5.0, 1), ("all", 5.0, 1), ("team+driver", 5.0, 1)}


def test_laps_meet_stops_without_a_column_for_their_start(spark, tiny_dir):
    plan = rc.laps_during_stops_report(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "lap_end#" in plan and "lap_start#" not in plan
