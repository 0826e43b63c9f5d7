"""How many drivers seasons share, from stored summaries of a fixed size.

A season's drivers are kept as a theta sketch: a sample of hash values that
can be united, intersected and subtracted. New laps only add to the sketches,
so no earlier lap is read again, and laps that come twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layout import Layout
from strata.session import path_exists
from strata.sources.readers import read_raw_table

#: Sketches hold up to 2 to this power hash values: 128 KB each, with a standard error of 0.8% of the two seasons' drivers.
SKETCH_SIZE = 14


def season_sketches(laps: DataFrame, races: DataFrame) -> DataFrame:
    """(season, drivers): one sketch of the drivers with a lap in each season; laps of unknown races are left out."""
    starters = laps.select("raceId", "driverId").distinct()
    return starters.join(races.select("raceId", F.col("year").alias("season")), "raceId").groupBy("season").agg(
        F.theta_sketch_agg("driverId", SKETCH_SIZE).alias("drivers"))


def stored_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The sketches after the latest delivery."""
    stored = spark.read.parquet(path)
    latest = stored.agg(F.max("delivery")).first()[0]
    return stored.where(F.col("delivery") == latest).select("season", "drivers")


def add_laps(spark: SparkSession, path: str, laps: DataFrame, races: DataFrame) -> None:
    """Adds a delivery of laps to the sketches under ``path``, as a new partition; the earlier one stays readable meanwhile."""
    sketches, delivery = season_sketches(laps, races), 0
    if path_exists(spark, path):
        delivery = spark.read.parquet(path).agg(F.max("delivery")).first()[0] + 1
        sketches = sketches.union(stored_sketches(spark, path)).groupBy("season").agg(
            F.theta_union_agg("drivers", SKETCH_SIZE).alias("drivers"))
    sketches.write.parquet(f"{path}/delivery={delivery}")


def season_driver_overlap(sketches: DataFrame) -> DataFrame:
    """For each two seasons about how many drivers took part in both (shared), only in the first (lost) and only in the second
    (gained). There is one row a season to pair, however many laps and drivers there are."""
    a = sketches.select(F.col("season").alias("season_a"), F.col("drivers").alias("a"))
    b = sketches.select(F.col("season").alias("season_b"), F.col("drivers").alias("b"))
    return a.join(b, F.col("season_a") < F.col("season_b")).select(
        "season_a", "season_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("lost"),
        F.theta_sketch_estimate(F.theta_difference("b", "a")).alias("gained"))


def season_driver_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivers the laps of each season's first half, then those of its second half, and compares the seasons."""
    laps, races = read_raw_table(spark, tables_dir, "lap_times"), read_raw_table(spark, tables_dir, "races")
    path = Layout.fresh(spark, "season_driver_overlap").processed_path("season_drivers")
    for half in (F.month("date") <= 6, F.month("date") > 6):
        add_laps(spark, path, laps, races.where(half))
    return season_driver_overlap(stored_sketches(spark, path))


SEASON_DRIVER_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT r.year AS season, l.driverId FROM lap_times l JOIN races r USING (raceId)),
n AS (SELECT season, count(*) AS n FROM d GROUP BY season),
common AS (SELECT a.season AS season_a, b.season AS season_b, count(*) AS shared
         FROM d a JOIN d b ON a.driverId = b.driverId AND a.season < b.season GROUP BY ALL)
SELECT a.season AS season_a, b.season AS season_b, coalesce(shared, 0) AS shared,
       a.n - coalesce(shared, 0) AS lost, b.n - coalesce(shared, 0) AS gained
FROM n a JOIN n b ON a.season < b.season LEFT JOIN common ON season_a = a.season AND season_b = b.season
"""
