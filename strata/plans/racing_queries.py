"""Racing reports run over raw feed tables delivered as Parquet.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<feed>.parquet`` per raw feed, derives the processed layer lazily and
produces one report. Reports that the pipeline stores are written to a
fresh lake under the cluster's shared folder and read back.

The ``*_SQL`` constants state the same reports in plain SQL over the raw
tables (as views named after the feeds); tests run them on DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layout import Layout
from strata.plans import racing
from strata.sources import sinks
from strata.sources.readers import read_parquet

# Race results (without the run-time column) in SQL over the raw tables.
RACE_RESULTS_SQL = """
WITH latest AS (
    SELECT *, max(file_date) OVER (PARTITION BY raceId) AS newest_delivery FROM results
),
res AS (SELECT * FROM latest WHERE file_date = newest_delivery),
race_dim AS (
    SELECT ra.raceId, ra.year, ra.name, ra.date, ra.time, ci.location
    FROM races ra JOIN circuits ci ON ra.circuitId = ci.circuitId
)
SELECT
    rd.year AS race_year,
    rd.name AS race_name,
    CASE WHEN regexp_full_match(rd.time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(CAST(rd.date AS VARCHAR) || ' ' || rd.time, '%Y-%m-%d %H:%M:%S') END
        AS race_date,
    rd.location AS circuit_location,
    d.name.forename || ' ' || d.name.surname AS driver_name,
    d.number AS driver_number,
    d.nationality AS driver_nationality,
    c.name AS team,
    res.grid,
    res.fastestLap AS fastest_lap,
    res.time AS race_time,
    res.points,
    res.position
FROM res
JOIN race_dim rd ON res.raceId = rd.raceId
JOIN drivers d ON res.driverId = d.driverId
JOIN constructors c ON res.constructorId = c.constructorId
"""

DRIVER_STANDINGS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
totals AS (
    SELECT race_year, driver_name, driver_nationality, team,
           CAST(sum(points) AS DOUBLE) AS total_points,
           CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins
    FROM rr GROUP BY race_year, driver_name, driver_nationality, team
)
SELECT race_year, driver_name, driver_nationality, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY total_points DESC NULLS LAST, wins ASC) AS INTEGER) AS rank
FROM totals
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
totals AS (
    SELECT race_year, team,
           CAST(sum(points) AS DOUBLE) AS total_points,
           CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins
    FROM rr GROUP BY race_year, team
)
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY total_points DESC NULLS LAST, wins ASC) AS INTEGER) AS rank
FROM totals
"""

# Default season of the single-season reports.
DEFAULT_SEASON = 2020
# Default seasons of the multi-season report.
DEFAULT_SEASONS = (2019, 2020)

DRIVER_POINTS_AND_RACES_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL})
SELECT driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(DISTINCT race_name) AS BIGINT) AS distinct_race_names
FROM rr WHERE race_year = {DEFAULT_SEASON} GROUP BY driver_name
"""

MULTI_SEASON_DRIVER_POINTS_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL})
SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points
FROM rr WHERE race_year IN ({", ".join(str(s) for s in DEFAULT_SEASONS)})
GROUP BY race_year, driver_name
"""


def race_results_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the presentation race results (replacing the dataset) and read
    them back."""
    layout = Layout.fresh(spark, "race_results")
    out = layout.presentation_path("race_results")
    sinks.write_overwrite(racing.race_results_from_tables(spark, tables_dir), out)
    return read_parquet(spark, out)


def driver_standings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season driver standings, written once to a new location."""
    layout = Layout.fresh(spark, "driver_standings")
    out = layout.presentation_path("driver_standings")
    sinks.write_new(racing.driver_standings(racing.race_results_from_tables(spark, tables_dir)), out)
    return read_parquet(spark, out)


def constructor_standings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season constructor standings, written once to a new location."""
    layout = Layout.fresh(spark, "constructor_standings")
    out = layout.presentation_path("constructor_standings")
    sinks.write_new(
        racing.constructor_standings(racing.race_results_from_tables(spark, tables_dir)), out
    )
    return read_parquet(spark, out)


def standings_write_once_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the driver standings to an empty location, try again, and read
    what is there: the second write must fail and change nothing."""
    layout = Layout.fresh(spark, "standings_write_once")
    out = layout.presentation_path("driver_standings")
    standings = racing.driver_standings(racing.race_results_from_tables(spark, tables_dir))
    sinks.write_new(standings, out)
    try:
        sinks.write_new(standings, out)
    except Exception as err:  # the refusal is the expected outcome
        if "already exists" not in str(err).lower() and "path_already_exists" not in str(err).lower():
            raise
    else:
        raise RuntimeError(f"a second write to {out} was accepted")
    return read_parquet(spark, out)


def race_classification_report(spark: SparkSession, tables_dir: str,
                               race_year: int | None = None,
                               race_name: str | None = None) -> DataFrame:
    """One race's presentation rows ordered by points. Without parameters
    the first race (by date) of the latest season with results is shown."""
    rr = racing.race_results_from_tables(spark, tables_dir, seasons=None if race_year is None else [race_year])
    if race_year is None or race_name is None:
        first = (
            rr.where(F.col("race_date").isNotNull())
            .groupBy("race_year", "race_name")
            .agg(F.min("race_date").alias("first_date"))
            .orderBy(F.col("race_year").desc(), F.col("first_date").asc(), F.col("race_name"))
            .limit(1)
            .collect()
        )
        if not first:
            return rr.limit(0)
        race_year, race_name = first[0]["race_year"], first[0]["race_name"]
        rr = racing.race_results_from_tables(spark, tables_dir, seasons=[race_year])
    return racing.race_classification(rr, race_year, race_name)


def driver_points_and_races_report(spark: SparkSession, tables_dir: str,
                                   race_year: int = DEFAULT_SEASON) -> DataFrame:
    return racing.driver_points_and_races(
        racing.race_results_from_tables(spark, tables_dir, seasons=[race_year]), race_year)


def multi_season_driver_points_report(spark: SparkSession, tables_dir: str,
                                      seasons=DEFAULT_SEASONS) -> DataFrame:
    return racing.multi_season_driver_points(
        racing.race_results_from_tables(spark, tables_dir, seasons=seasons), seasons
    )


SEASON_RACES_SQL_TEMPLATE = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name
FROM races WHERE year = {race_year}
"""

CIRCUITS_WITH_SEASON_RACES_SQL = f"""
SELECT c.circuitId AS circuit_id, c.circuitRef AS circuit_ref, c.name AS circuit_name, c.location,
       c.country, c.lat AS latitude, c.lng AS longitude, c.alt AS altitude, r.raceId AS race_id,
       r.year AS race_year, r.round, r.name AS race_name,
       CASE WHEN regexp_full_match(r.time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(CAST(r.date AS VARCHAR) || ' ' || r.time, '%Y-%m-%d %H:%M:%S') END
           AS race_timestamp
FROM circuits c JOIN races r ON c.circuitId = r.circuitId
WHERE r.year = {DEFAULT_SEASON}
"""


def season_races_report(spark: SparkSession, tables_dir: str,
                        race_year: int = DEFAULT_SEASON) -> DataFrame:
    """Write the processed races dataset partitioned by season, then read
    one season: the filter on the partition column prunes every other
    season's folder before any file is opened."""
    layout = Layout.fresh(spark, "season_races")
    path = layout.processed_path("races")
    sinks.write_partitioned_overwrite(
        racing.processed_races(racing.read_raw_table(spark, tables_dir, "races")), path, ["race_year"]
    )
    return racing.read_processed_races(spark, path, race_year)


def circuits_with_season_races_report(spark: SparkSession, tables_dir: str,
                                      race_year: int = DEFAULT_SEASON) -> DataFrame:
    p = racing.processed_from_tables(spark, tables_dir)
    return racing.circuits_with_season_races(p["circuits"], p["races"], race_year)
