"""Stints, corrections, feed reconciliation and driver details over time.

Functions take raw feeds or clean results (see ``analytics.latest_results``)
and return reports. Each ``*_report`` function takes ``(spark, tables_dir)``
with one ``<feed>.parquet`` per raw feed; the ``*_SQL`` constants state the
same results in plain SQL, and tests compare the two.

A driver may hold a large share of all rows. Groups are therefore a car in
one race, a result, or a driver within one year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_iso_date
from strata.functions.text import upper_text
from strata.operators.relational import count_if
from strata.plans import analytics
from strata.plans.analytics_queries import CLEAN_RESULTS_SQL
from strata.sources.readers import read_raw_table


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Laps, mean lap time and change per lap of every stint.

    A stop on a lap ends the stint with that lap. Laps with a stop count as
    laps of the stint but not for its pace. Races without any recorded stop
    are left out, as their stints are unknown."""
    stops = pit_stops.groupBy("raceId", "driverId").agg(F.collect_set("lap").alias("stops"))
    laps = (
        analytics.distinct_laps(lap_times.select("raceId", "driverId", "lap", "milliseconds"))
        .join(pit_stops.select("raceId"), "raceId", "left_semi")
        .join(stops, ["raceId", "driverId"], "left")
        .withColumn("stops", F.coalesce("stops", F.array().cast("array<int>")))
    )
    timed = ~F.array_contains("stops", F.col("lap"))
    return laps.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        (F.size(F.filter("stops", lambda stop: stop < F.col("lap"))) + 1).alias("stint"),
        "lap",
        F.when(timed, F.col("milliseconds")).alias("pace_ms"),
        F.when(timed, F.col("lap")).alias("pace_lap"),
    ).groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("lap_count"),
        F.avg("pace_ms").alias("mean_lap_ms"),
        F.regr_slope("pace_ms", "pace_lap").alias("drift_ms_per_lap"),
    )


def results_corrections(results: DataFrame) -> DataFrame:
    """What each later delivery of a race changed against the one before it:
    results added, removed, or with other points or another position."""
    rows = results.select("raceId", "resultId", "driverId", "file_date", "points", "position").dropDuplicates(
        ["raceId", "resultId", "file_date"])
    by_date = Window.partitionBy("raceId").orderBy("file_date")
    deliveries = results.select("raceId", "file_date").distinct().select(
        "raceId", "file_date",
        F.lag("file_date").over(by_date).alias("earlier"),
        F.lead("file_date").over(by_date).alias("later"),
    )
    dated = rows.join(deliveries, ["raceId", "file_date"])
    payload = F.struct("driverId", "points", "position")
    after = dated.where("earlier IS NOT NULL").select(
        "raceId", "resultId", F.col("earlier").alias("previous_file_date"), "file_date", payload.alias("after"))
    before = dated.where("later IS NOT NULL").select(
        "raceId", "resultId", F.col("file_date").alias("previous_file_date"), F.col("later").alias("file_date"),
        payload.alias("before"))
    both = after.join(before, ["raceId", "resultId", "previous_file_date", "file_date"], "full_outer")
    same = (F.col("before.points").eqNullSafe(F.col("after.points"))
            & F.col("before.position").eqNullSafe(F.col("after.position")))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(~same, "changed"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        F.col("raceId").alias("race_id"),
        F.col("resultId").alias("result_id"),
        F.coalesce("after.driverId", "before.driverId").alias("driver_id"),
        "previous_file_date", "file_date", "change",
        F.col("before.points").alias("points_before"),
        F.col("after.points").alias("points_after"),
        F.col("before.position").alias("position_before"),
        F.col("after.position").alias("position_after"),
    )


def lap_results_reconciliation(clean: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Cars whose timed laps disagree with their race result, with the first
    disagreement found: missing laps, their number, the total time, or laps
    without any result."""
    timed = analytics.distinct_laps(lap_times.select("raceId", "driverId", "lap", "milliseconds")).groupBy(
        "raceId", "driverId").agg(F.count(F.lit(1)).alias("timed_laps"), F.sum("milliseconds").alias("timed_ms"))
    joined = clean.select("raceId", "driverId", "resultId", "laps", "milliseconds").join(
        timed, ["raceId", "driverId"], "full_outer"
    ).withColumn("timed_laps", F.coalesce("timed_laps", F.lit(0).cast("bigint")))
    finding = (
        F.when(F.col("resultId").isNull(), "no_result")
        .when((F.col("laps") > 0) & (F.col("timed_laps") == 0), "no_laps")
        .when(F.col("laps") != F.col("timed_laps"), "lap_count")
        .when(F.col("milliseconds") != F.col("timed_ms"), "race_time")
    )
    return joined.withColumn("finding", finding).where("finding IS NOT NULL").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("resultId").alias("result_id"), "finding", F.col("laps").alias("result_laps"), "timed_laps",
        F.col("milliseconds").alias("result_ms"), "timed_ms",
    )


def results_with_driver_as_of_race(clean: DataFrame, races: DataFrame, drivers: DataFrame,
                                   updates: DataFrame) -> DataFrame:
    """Each result with its driver's name and birth date as known on race
    day: from the latest update dated on or before the race, else from the
    driver master data.

    Updates and results share one timeline per driver, along which the
    newest update is carried forward. The timeline is cut by year, so a
    driver with very many results is spread over many tasks."""
    started = clean.select("resultId", "raceId", "driverId").join(
        races.select("raceId", F.col("date").alias("race_date")), "raceId")
    details = F.struct(F.col("day").alias("valid_from"), F.col("name.forename").alias("forename"),
                       F.col("name.surname").alias("surname"), F.col("dob").cast("string").alias("dob"))
    known = updates.withColumn("day", parse_iso_date("file_date")).where("day IS NOT NULL").select(
        "driverId", "day", details.alias("update")).distinct()
    timeline = started.withColumn("day", F.col("race_date")).unionByName(known, allowMissingColumns=True)
    carried = analytics.running_max(timeline, ["driverId"], ["day"], "update", F.year("day"), "newest").where(
        "resultId IS NOT NULL")
    master = drivers.select("driverId", F.struct(
        F.lit(None).cast("date").alias("valid_from"), F.col("name.forename").alias("forename"),
        F.col("name.surname").alias("surname"), F.col("dob").cast("string").alias("dob")).alias("master"))
    return carried.join(master, "driverId", "left").withColumn(
        "details", F.coalesce("newest", "master")
    ).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), "race_date",
        "details.forename", "details.surname", "details.dob", "details.valid_from",
    )


def closest_finishes(clean: DataFrame, races: DataFrame, drivers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` races with the smallest time between winner and runner-up,
    closest first. Races with a shared or missing first or second place, a
    missing time or different lap counts are left out."""
    def placed(position: int, column: str):
        return F.max(F.when(F.col("position") == position, F.col(column)))

    finishes = clean.where(F.col("position").isin(1, 2)).groupBy("raceId").agg(
        count_if(F.col("position") == 1).alias("firsts"),
        count_if(F.col("position") == 2).alias("seconds"),
        (placed(2, "milliseconds") - placed(1, "milliseconds")).alias("margin_ms"),
        (placed(2, "laps") - placed(1, "laps")).alias("laps_behind"),
        placed(1, "driverId").alias("first_id"),
        placed(2, "driverId").alias("second_id"),
    ).where("firsts = 1 AND seconds = 1 AND laps_behind = 0 AND margin_ms >= 0")
    closest = finishes.join(
        races.select("raceId", F.col("name").alias("race_name"), F.col("date").alias("race_date")), "raceId"
    ).orderBy("margin_ms", "raceId").limit(n)
    full_name = upper_text(F.concat("name.forename", F.lit(" "), "name.surname"))
    winners = drivers.select(F.col("driverId").alias("first_id"), full_name.alias("winner"))
    runners_up = drivers.select(F.col("driverId").alias("second_id"), full_name.alias("runner_up"))
    return (
        closest.join(winners, "first_id", "left").join(runners_up, "second_id", "left")
        .select(F.col("raceId").alias("race_id"), "race_name", "race_date", "winner", "runner_up", "margin_ms")
        .orderBy("margin_ms", "race_id")
    )


# --- SQL statements of the same results ------------------------------------

STINT_PACE_SQL = """
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times
    WHERE raceId IN (SELECT raceId FROM pit_stops)
),
stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
numbered AS (
    SELECT l.*, 1 + (SELECT count(*) FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId
                     AND s.lap < l.lap) AS stint,
           EXISTS (SELECT 1 FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId
                   AND s.lap = l.lap) AS stopped
    FROM laps l
)
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS lap_count, avg(milliseconds) FILTER (NOT stopped) AS mean_lap_ms,
       CASE WHEN count(*) FILTER (NOT stopped) > 1
            THEN regr_slope(milliseconds, lap) FILTER (NOT stopped) END AS drift_ms_per_lap
FROM numbered GROUP BY ALL
"""

RESULTS_CORRECTIONS_SQL = """
WITH rows AS (SELECT DISTINCT raceId, resultId, driverId, file_date, points, position FROM results),
pairs AS (
    SELECT * FROM (
        SELECT raceId, file_date, lag(file_date) OVER (PARTITION BY raceId ORDER BY file_date) AS earlier
        FROM (SELECT DISTINCT raceId, file_date FROM rows)
    ) WHERE earlier IS NOT NULL
),
ids AS (
    SELECT DISTINCT p.raceId, p.file_date, p.earlier, r.resultId
    FROM pairs p JOIN rows r ON r.raceId = p.raceId AND r.file_date IN (p.file_date, p.earlier)
)
SELECT i.raceId AS race_id, i.resultId AS result_id, coalesce(a.driverId, b.driverId) AS driver_id,
       i.earlier AS previous_file_date, i.file_date,
       CASE WHEN b.resultId IS NULL THEN 'added' WHEN a.resultId IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.points AS points_before, a.points AS points_after,
       b.position AS position_before, a.position AS position_after
FROM ids i
LEFT JOIN rows a ON a.raceId = i.raceId AND a.resultId = i.resultId AND a.file_date = i.file_date
LEFT JOIN rows b ON b.raceId = i.raceId AND b.resultId = i.resultId AND b.file_date = i.earlier
WHERE a.resultId IS NULL OR b.resultId IS NULL
   OR a.points IS DISTINCT FROM b.points OR a.position IS DISTINCT FROM b.position
"""

LAP_RESULTS_RECONCILIATION_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL}),
timed AS (
    SELECT raceId, driverId, count(*) AS timed_laps, CAST(sum(milliseconds) AS BIGINT) AS timed_ms
    FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times) GROUP BY ALL
)
SELECT * FROM (
    SELECT c.raceId AS race_id, c.driverId AS driver_id, c.resultId AS result_id,
           CASE WHEN c.laps > 0 AND t.raceId IS NULL THEN 'no_laps'
                WHEN c.laps <> coalesce(t.timed_laps, 0) THEN 'lap_count'
                WHEN c.milliseconds <> t.timed_ms THEN 'race_time' END AS finding,
           c.laps AS result_laps, coalesce(t.timed_laps, 0) AS timed_laps, c.milliseconds AS result_ms, t.timed_ms
    FROM clean c LEFT JOIN timed t ON t.raceId = c.raceId AND t.driverId = c.driverId
) WHERE finding IS NOT NULL
UNION ALL
SELECT t.raceId, t.driverId, NULL, 'no_result', NULL, t.timed_laps, NULL, t.timed_ms
FROM timed t WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.raceId = t.raceId AND c.driverId = t.driverId)
"""

RESULTS_WITH_DRIVER_AS_OF_RACE_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL}),
started AS (SELECT c.resultId, c.raceId, c.driverId, r.date AS race_date FROM clean c JOIN races r USING (raceId)),
updates AS (SELECT DISTINCT driverId, CAST(file_date AS DATE) AS day, dob, name FROM driver_updates),
chosen AS (
    SELECT s.resultId, max(u.day) AS day FROM started s
    JOIN updates u ON u.driverId = s.driverId AND u.day <= s.race_date GROUP BY s.resultId
)
SELECT s.resultId AS result_id, s.raceId AS race_id, s.driverId AS driver_id, s.race_date,
       CASE WHEN c.day IS NULL THEN d.name.forename ELSE u.name.forename END AS forename,
       CASE WHEN c.day IS NULL THEN d.name.surname ELSE u.name.surname END AS surname,
       CASE WHEN c.day IS NULL THEN CAST(d.dob AS VARCHAR) ELSE u.dob END AS dob, c.day AS valid_from
FROM started s LEFT JOIN chosen c ON c.resultId = s.resultId
LEFT JOIN updates u ON u.driverId = s.driverId AND u.day = c.day
LEFT JOIN drivers d ON d.driverId = s.driverId
"""

# The names are left to tests, as SQL engines differ in upper-casing.
CLOSEST_FINISHES_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL}),
places AS (
    SELECT raceId, position, min(driverId) AS driverId, min(milliseconds) AS ms, min(laps) AS laps
    FROM clean WHERE position <= 2 GROUP BY ALL HAVING count(*) = 1
)
SELECT r.raceId AS race_id, r.name AS race_name, r.date AS race_date, b.ms - a.ms AS margin_ms
FROM places a JOIN places b ON a.raceId = b.raceId AND a.position = 1 AND b.position = 2
JOIN races r ON r.raceId = a.raceId
WHERE a.laps = b.laps AND b.ms >= a.ms ORDER BY margin_ms, race_id LIMIT 20
"""


# --- reports ---------------------------------------------------------------


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_results(read_raw_table(spark, tables_dir, "results"))


def stint_pace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stint_pace(read_raw_table(spark, tables_dir, "lap_times"), read_raw_table(spark, tables_dir, "pit_stops"))


def results_corrections_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results_corrections(read_raw_table(spark, tables_dir, "results"))


def lap_results_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lap_results_reconciliation(_clean(spark, tables_dir), read_raw_table(spark, tables_dir, "lap_times"))


def results_with_driver_as_of_race_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results_with_driver_as_of_race(
        _clean(spark, tables_dir), read_raw_table(spark, tables_dir, "races"),
        read_raw_table(spark, tables_dir, "drivers"), read_raw_table(spark, tables_dir, "driver_updates"))


def closest_finishes_report(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return closest_finishes(_clean(spark, tables_dir), read_raw_table(spark, tables_dir, "races"),
                            read_raw_table(spark, tables_dir, "drivers"), n)
