import pytest

from strata.plans import season_overlap as so
from tests.conftest import rows_of, sql_rows


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_overlap_is_near_the_exact_counts(spark, request, which):
    tables = request.getfixturevalue(which)
    got = rows_of(so.season_driver_overlap_report(spark, tables))
    want = sql_rows(tables, so.SEASON_DRIVER_OVERLAP_SQL)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    for mine, exact in zip(got, want):
        assert all(abs(x - y) <= 0.05 * sum(exact[2:]) for x, y in zip(mine[2:], exact[2:]))


def test_many_drivers_and_repeated_deliveries(spark, scratch):
    """Made-up seasons of 60,000 and 50,000 drivers that share 20,000."""
    races = spark.createDataFrame([(1, 2001), (2, 2002)], "raceId BIGINT, year INT")
    first = spark.range(60_000).selectExpr("1L AS raceId", "id AS driverId")
    second = spark.range(40_000, 90_000).selectExpr("2L AS raceId", "id AS driverId")
    for laps in (first, second.where("driverId % 2 = 0"), second, first, spark.range(5).selectExpr("9L AS raceId", "id AS driverId")):
        so.add_laps(spark, f"{scratch}/s", laps, races)
    row, = so.season_driver_overlap(so.stored_sketches(spark, f"{scratch}/s")).collect()
    assert (row.season_a, row.season_b) == (2001, 2002)
    assert row.shared == pytest.approx(20_000, abs=4_500)
    assert row.lost == pytest.approx(40_000, abs=4_500) and row.gained == pytest.approx(30_000, abs=4_500)
    assert so.stored_sketches(spark, f"{scratch}/s").selectExpr("max(length(drivers))").first()[0] < 150_000
