import pytest

from strata.plans import analytics, lending_queries, podium_model, race_insights as ri
from strata.sources.readers import read_raw_table
from tests.conftest import assert_same, rows_of, sql_rows

CASES = [
    (ri.stint_pace_report, ri.STINT_PACE_SQL),
    (ri.results_corrections_report, ri.RESULTS_CORRECTIONS_SQL),
    (ri.lap_results_reconciliation_report, ri.LAP_RESULTS_RECONCILIATION_SQL),
    (ri.results_with_driver_as_of_race_report, ri.RESULTS_WITH_DRIVER_AS_OF_RACE_SQL),
]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_closest_finishes(spark, request, which):
    tables = request.getfixturevalue(which)
    got = ri.closest_finishes_report(spark, tables)
    assert_same(got, tables, ri.CLOSEST_FINISHES_SQL, ["race_id", "race_name", "race_date", "margin_ms"])
    order = [(r["margin_ms"], r["race_id"]) for r in got.collect()]
    assert order == sorted(order)


def test_closest_finishes_upper_cases_by_unicode_rules(spark):
    clean = spark.createDataFrame([(1, 10, 1, 5, 100), (1, 11, 2, 5, 130)],
                                  "raceId BIGINT, driverId BIGINT, position INT, laps INT, milliseconds INT")
    races = spark.createDataFrame([(1, "Race")], "raceId BIGINT, name STRING").selectExpr("*", "DATE'2020-01-01' date")
    drivers = spark.createDataFrame([(10, ("René", "Groß")), (11, (None, "Alone"))],
                                    "driverId BIGINT, name STRUCT<forename: STRING, surname: STRING>")
    row = ri.closest_finishes(clean, races, drivers).first()
    assert (row["winner"], row["runner_up"], row["margin_ms"]) == ("RENÉ GROSS", None, 30)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_repayment_schedule_follows_every_balance(spark, request, which):
    tables = request.getfixturevalue(which)
    got = rows_of(lending_queries.repayment_schedule_report(spark, tables))
    want = sql_rows(tables, lending_queries.REPAYMENT_SCHEDULE_SQL)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    for mine, theirs in zip(got, want):
        assert mine[2:] == pytest.approx(theirs[2:], rel=1e-7, abs=1e-6)


def test_podium_model_ranks_held_out_entries(spark, small_dir):
    clean = analytics.latest_results(read_raw_table(spark, small_dir, "results"))
    races, qualifying = (read_raw_table(spark, small_dir, t) for t in ("races", "qualifying"))
    scored = podium_model.score_entries(clean, races, qualifying)
    assert scored.held_out_auc is None or scored.held_out_auc > 0.65
    rows = scored.scores.collect()
    assert len({r["result_id"] for r in rows}) == len(rows) == clean.join(races, "raceId", "left_semi").count()
    assert all(0 <= r["podium_probability"] <= 1 for r in rows)
