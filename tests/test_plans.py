"""Physical-plan properties of the reports: everything stays in the JVM
and no join degenerates into a Cartesian or nested-loop product."""

import pytest

from strata.plans import analytics_queries as aq, lending_queries as lq, racing_queries as rq

REPORTS = [
    rq.race_results_report, rq.driver_standings_report, rq.constructor_standings_report,
    rq.driver_points_and_races_report, rq.multi_season_driver_points_report,
    rq.circuits_with_season_races_report, rq.season_races_report,
    aq.latest_results_report, aq.results_per_race_report, aq.driver_career_summary_report,
    aq.positions_gained_report, aq.fastest_laps_report, aq.circuit_lap_records_report,
    aq.driver_race_pace_report, aq.lap_position_changes_report, aq.lap_time_quantiles_report,
    aq.distinct_drivers_per_season_approx_report, aq.pit_stop_summary_report,
    aq.qualifying_vs_finish_report, aq.season_points_progression_report,
    aq.championship_leader_after_race_report, aq.raw_feed_repeats_report,
    aq.column_null_profile_report, lq.member_loan_portfolio_report, lq.loan_status_by_grade_report,
    lq.loan_rate_by_grade_term_report, lq.loans_term_or_rate_filter_report,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_plan_stays_in_jvm_without_products(spark, tiny_dir, report):
    df = report(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{word} in plan of {report.__name__}"


def test_scans_read_only_needed_columns(spark, tiny_dir):
    df = aq.fastest_laps_report(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and all("position" not in line for line in schemas)
