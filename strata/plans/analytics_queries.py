"""Racing analytics and data-quality reports over raw feed tables.

Each function takes ``(spark, tables_dir)`` with one ``<feed>.parquet`` per
raw feed. The ``*_SQL`` constants state the same results in plain SQL over
the raw tables (views named after the feeds); tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layout import Layout
from strata.plans import analytics, racing
from strata.sources import feeds, sinks
from strata.sources.readers import read_parquet, read_raw_table

RACING_TABLES = ("circuits", "constructors", "races", "drivers", "results", "pit_stops",
                 "lap_times", "qualifying")
RAW_TABLES = RACING_TABLES + ("driver_updates", "borrowers", "loans", "loan_accounts")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, name)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_results(_t(spark, tables_dir, "results"))


# --- SQL statements of the same results ------------------------------------

CLEAN_RESULTS_SQL = """
SELECT DISTINCT * EXCLUDE (newest_delivery) FROM (
    SELECT *, max(file_date) OVER (PARTITION BY raceId) AS newest_delivery FROM results
) WHERE file_date = newest_delivery
"""

LATEST_RESULTS_SQL = CLEAN_RESULTS_SQL

RESULTS_PER_RACE_SQL = """
SELECT raceId AS race_id, count(*) AS result_count FROM (
    SELECT *, max(file_date) OVER (PARTITION BY raceId) AS newest_delivery FROM results
) WHERE file_date = newest_delivery GROUP BY raceId
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL})
SELECT c.driverId AS driver_id, count(DISTINCT c.raceId) AS races,
       count(CASE WHEN c.position = 1 THEN 1 END) AS wins,
       count(CASE WHEN c.position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
       CAST(coalesce(sum(c.points), 0) AS DOUBLE) AS total_points,
       min(r.year) AS first_year, max(r.year) AS last_year
FROM clean c JOIN races r ON c.raceId = r.raceId GROUP BY c.driverId
"""

POSITIONS_GAINED_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL})
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid, position,
       grid - position AS positions_gained
FROM clean WHERE position IS NOT NULL AND grid > 0
"""

DISTINCT_LAPS_SQL = "SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds FROM lap_times"

LAP_TIMES_DEDUP_SQL = DISTINCT_LAPS_SQL

FASTEST_LAPS_SQL = f"""
WITH laps AS ({DISTINCT_LAPS_SQL}),
best AS (SELECT raceId, min(milliseconds) AS ms FROM laps GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, l.time
FROM laps l JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.ms
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH laps AS (
    SELECT l.*, r.circuitId, r.year FROM ({DISTINCT_LAPS_SQL}) l JOIN races r ON l.raceId = r.raceId
),
best AS (SELECT circuitId, min(milliseconds) AS ms FROM laps GROUP BY circuitId)
SELECT l.circuitId AS circuit_id, l.milliseconds, l.raceId AS race_id, l.year AS race_year,
       l.driverId AS driver_id, l.lap
FROM laps l JOIN best b ON l.circuitId = b.circuitId AND l.milliseconds = b.ms
"""

DRIVER_RACE_PACE_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS lap_count,
       avg(milliseconds) AS mean_lap_ms, min(milliseconds) AS best_lap_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM ({DISTINCT_LAPS_SQL}) GROUP BY raceId, driverId
"""

LAP_POSITION_CHANGES_SQL = f"""
WITH laps AS ({DISTINCT_LAPS_SQL}),
steps AS (
    SELECT raceId, driverId, lap, position,
           CASE WHEN lag(lap) OVER w = lap - 1 THEN lag(position) OVER w END AS prev_position
    FROM laps WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
),
ends AS (SELECT raceId, driverId, min(lap) AS first_lap, max(lap) AS last_lap FROM laps GROUP BY ALL),
agg AS (
    SELECT raceId, driverId,
           count(CASE WHEN position < prev_position THEN 1 END) AS laps_gained,
           count(CASE WHEN position > prev_position THEN 1 END) AS laps_lost
    FROM steps GROUP BY raceId, driverId
)
SELECT a.raceId AS race_id, a.driverId AS driver_id, a.laps_gained, a.laps_lost,
       CAST(f.position - l.position AS INTEGER) AS net_change
FROM agg a JOIN ends e ON a.raceId = e.raceId AND a.driverId = e.driverId
JOIN laps f ON f.raceId = e.raceId AND f.driverId = e.driverId AND f.lap = e.first_lap
JOIN laps l ON l.raceId = e.raceId AND l.driverId = e.driverId AND l.lap = e.last_lap
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL}),
stops AS (SELECT DISTINCT raceId, driverId, stop, milliseconds FROM pit_stops),
teams AS (SELECT DISTINCT raceId, driverId, constructorId FROM clean)
SELECT s.raceId AS race_id, t.constructorId AS constructor_id, count(*) AS stop_count,
       avg(s.milliseconds) AS mean_stop_ms, min(s.milliseconds) AS min_stop_ms
FROM stops s JOIN teams t ON s.raceId = t.raceId AND s.driverId = t.driverId
GROUP BY s.raceId, t.constructorId
"""

QUALIFYING_VS_FINISH_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL})
SELECT q.position AS qualifying_position, count(*) AS entries,
       count(CASE WHEN c.position = 1 THEN 1 END) AS wins, avg(c.positionOrder) AS mean_finish
FROM qualifying q JOIN clean c ON q.raceId = c.raceId AND q.driverId = c.driverId
GROUP BY q.position
"""

SEASON_POINTS_PROGRESSION_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL}),
j AS (
    SELECT r.year AS race_year, c.raceId AS race_id, r.date AS race_date, c.driverId AS driver_id,
           CAST(coalesce(c.points, 0) AS DOUBLE) AS points
    FROM clean c JOIN races r ON c.raceId = r.raceId
)
SELECT race_year, race_id, race_date, driver_id, points,
       sum(points) OVER (PARTITION BY race_year, driver_id ORDER BY race_date, race_id) AS cumulative_points
FROM j
"""

CHAMPIONSHIP_LEADER_AFTER_RACE_SQL = f"""
WITH prog AS ({SEASON_POINTS_PROGRESSION_SQL}),
season_races AS (SELECT DISTINCT race_year, race_id, race_date FROM prog),
standing AS (
    SELECT s.race_year, s.race_id, p.driver_id, sum(p.points) AS pts
    FROM season_races s JOIN prog p ON p.race_year = s.race_year
     AND (p.race_date < s.race_date OR (p.race_date = s.race_date AND p.race_id <= s.race_id))
    GROUP BY s.race_year, s.race_id, p.driver_id
),
best AS (SELECT race_id, max(pts) AS top FROM standing GROUP BY race_id)
SELECT s.race_year, s.race_id, s.driver_id, s.pts AS leader_points
FROM standing s JOIN best b ON s.race_id = b.race_id AND s.pts = b.top
"""

RESULTS_QUARANTINE_SQL = """
SELECT r.resultId, r.raceId, r.driverId, r.constructorId, r.file_date,
       CASE WHEN ra.raceId IS NULL THEN 'unknown_race'
            WHEN d.driverId IS NULL THEN 'unknown_driver'
            ELSE 'unknown_constructor' END AS reason
FROM results r
LEFT JOIN (SELECT DISTINCT raceId FROM races) ra ON r.raceId = ra.raceId
LEFT JOIN (SELECT DISTINCT driverId FROM drivers) d ON r.driverId = d.driverId
LEFT JOIN (SELECT DISTINCT constructorId FROM constructors) c ON r.constructorId = c.constructorId
WHERE ra.raceId IS NULL OR d.driverId IS NULL OR c.constructorId IS NULL
"""


PIT_STOP_DURATION_CHECK_SQL = """
WITH stops AS (SELECT DISTINCT raceId, driverId, stop, duration, milliseconds FROM pit_stops),
parsed AS (
    SELECT raceId AS race_id, driverId AS driver_id, stop, duration, milliseconds,
           CASE WHEN regexp_full_match(duration, '([0-9]+:)?[0-9]{1,2}[.][0-9]{1,3}') THEN
               CAST((CASE WHEN contains(duration, ':')
                          THEN CAST(split_part(duration, ':', 1) AS INTEGER) ELSE 0 END) * 60000
                    + CAST(CASE WHEN contains(duration, ':') THEN split_part(duration, ':', 2)
                                ELSE duration END AS DECIMAL(9, 3)) * 1000 AS BIGINT)
           END AS parsed_ms
    FROM stops
)
SELECT * FROM parsed WHERE parsed_ms IS DISTINCT FROM CAST(milliseconds AS BIGINT)
"""


def _feed_columns(name: str) -> list[str]:
    schema = feeds.FEEDS_BY_NAME[name].schema
    cols = []
    depth = 0
    token = ""
    for ch in schema + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            cols.append(token.strip().split(" ")[0])
            token = ""
        else:
            token += ch
    if name in ("results", "driver_updates"):
        cols.append("file_date")
    return cols


RAW_FEED_REPEATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_row_count"
    for t in RAW_TABLES
)

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count, "
    f"count(*) AS row_count FROM {t}"
    for t in RAW_TABLES
    for c in _feed_columns(t)
)


# --- queries ---------------------------------------------------------------


def latest_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def results_per_race_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = racing.processed_from_tables(spark, tables_dir)
    return analytics.results_per_race(p["results"])


def driver_career_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.driver_career_summary(_clean(spark, tables_dir), _t(spark, tables_dir, "races"))


def positions_gained_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.positions_gained(_clean(spark, tables_dir))


def fastest_laps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fastest_laps(_t(spark, tables_dir, "lap_times"))


def circuit_lap_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.circuit_lap_records(_t(spark, tables_dir, "lap_times"),
                                         _t(spark, tables_dir, "races"))


def driver_race_pace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.driver_race_pace(_t(spark, tables_dir, "lap_times"))


def lap_position_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.lap_position_changes(_t(spark, tables_dir, "lap_times"))


def lap_times_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.lap_times_dedup(_t(spark, tables_dir, "lap_times"))


def lap_time_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.lap_time_quantiles(_t(spark, tables_dir, "lap_times"))


def distinct_drivers_per_season_approx_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_drivers_per_season_approx(
        _t(spark, tables_dir, "lap_times"), _t(spark, tables_dir, "races")
    )


def pit_stop_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.pit_stop_summary(_t(spark, tables_dir, "pit_stops"), _clean(spark, tables_dir))


def qualifying_vs_finish_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.qualifying_vs_finish(_t(spark, tables_dir, "qualifying"), _clean(spark, tables_dir))


def season_points_progression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.season_points_progression(_clean(spark, tables_dir), _t(spark, tables_dir, "races"))


def championship_leader_after_race_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.championship_leader_after_race(
        _clean(spark, tables_dir), _t(spark, tables_dir, "races")
    )


def pit_stop_duration_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.pit_stop_duration_check(_t(spark, tables_dir, "pit_stops"))


def results_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every results row's references; write failing rows with their
    reason to a quarantine table and passing rows to the processed results,
    then return the quarantined rows."""
    checked = analytics.classify_result_references(
        _t(spark, tables_dir, "results"), _t(spark, tables_dir, "races"),
        _t(spark, tables_dir, "drivers"), _t(spark, tables_dir, "constructors"),
    )
    layout = Layout.fresh(spark, "results_quarantine")
    checked_path = layout.processed_path("results_checked")
    # One pass over the input decides every row; both outputs read it back.
    sinks.write_overwrite(checked, checked_path)
    checked = read_parquet(spark, checked_path)
    quarantine = layout.processed_path("results_quarantine")
    sinks.write_overwrite(
        checked.where(F.col("reason").isNotNull()).select(*analytics.QUARANTINE_COLUMNS), quarantine
    )
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    racing.apply_results_deliveries(spark, passing, layout.processed_path("results"), "racing_feed")
    return read_parquet(spark, quarantine)


def raw_feed_repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [analytics.feed_repeats(t, _t(spark, tables_dir, t)) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def column_null_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [analytics.column_nulls(t, _t(spark, tables_dir, t)) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)
