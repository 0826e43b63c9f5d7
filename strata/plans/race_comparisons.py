"""Cars and drivers compared with each other within races, circuits and seasons.

Functions take raw feeds or clean results (see ``analytics.latest_results``)
and return reports. Each ``*_report`` function takes ``(spark, tables_dir)``
with one ``<feed>.parquet`` per raw feed; the ``*_SQL`` constants state the
same results in plain SQL, and tests compare the two.

Cars are only compared inside groups of bounded size: a team's cars in one
race, the cars of a race on one lap, or those under way in one short span of
time. No report pairs all rows of a driver, circuit or season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.relational import count_if
from strata.plans import analytics, racing
from strata.plans.analytics_queries import CLEAN_RESULTS_SQL
from strata.plans.racing_queries import RACE_RESULTS_SQL
from strata.sources.readers import read_raw_table


def teammate_head_to_head(clean: DataFrame, races: DataFrame, most_cars: int = 100) -> DataFrame:
    """How often each of two drivers of one team finished ahead, per season.

    A team's drivers in a race are gathered into one array, whose pairs need
    no join. A team with more than ``most_cars`` drivers in a race is an error
    in the data, and the job fails rather than leave pairs out. A driver with
    several results for a team in a race counts with the best of them."""
    entries = (
        clean.where("constructorId IS NOT NULL")
        .groupBy("raceId", "constructorId", "driverId").agg(F.min("positionOrder").alias("place"))
        .join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
    )
    too_many = F.concat(F.lit(f"more than {most_cars} drivers of one team in race "), F.col("raceId").cast("string"))
    teams = entries.groupBy("race_year", "raceId", "constructorId").agg(
        F.sort_array(F.collect_list(F.struct("driverId", "place"))).alias("drivers")
    ).where(F.when(F.size("drivers") <= most_cars, F.size("drivers") > 1).otherwise(F.raise_error(too_many)))

    def with_later(driver: Column, at: Column) -> Column:
        later = F.slice("drivers", at + 2, F.size("drivers"))
        return F.transform(later, lambda other: F.struct(driver.alias("a"), other.alias("b")))

    pairs = teams.select("race_year", "constructorId", F.explode(F.flatten(F.transform("drivers", with_later))).alias("pair"))
    return pairs.groupBy(
        "race_year", F.col("constructorId").alias("constructor_id"),
        F.col("pair.a.driverId").alias("driver_a"), F.col("pair.b.driverId").alias("driver_b"),
    ).agg(
        F.count(F.lit(1)).alias("races_together"),
        count_if(F.col("pair.a.place") < F.col("pair.b.place")).alias("a_ahead"),
        count_if(F.col("pair.a.place") > F.col("pair.b.place")).alias("b_ahead"),
    )


def _lap_intervals(lap_times: DataFrame) -> DataFrame:
    """Distinct laps with the time since the race's start at which each ended."""
    laps = analytics.distinct_laps(lap_times.select("raceId", "driverId", "lap", "milliseconds"))
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap")
    return laps.withColumn("lap_end", F.sum("milliseconds").over(so_far))


def laps_during_stops(pit_stops: DataFrame, lap_times: DataFrame, bin_ms: int = 60_000) -> DataFrame:
    """For each pit stop, how many laps other cars had under way meanwhile, and their mean time.

    Stops and laps are filed under every ``bin_ms`` of race time they touch
    and meet only within a bin, so the work follows the cars on track at one
    time, not all laps of a race. A lap that meets a stop in several bins
    counts in the one where they first overlap."""
    laps = _lap_intervals(lap_times)
    stops = pit_stops.select("raceId", "driverId", "stop", "lap", "milliseconds").dropDuplicates(["raceId", "driverId", "stop"])
    own = laps.select("raceId", "driverId", F.col("lap").alias("own_lap"), "lap_end")
    ends = (
        stops.join(own, ["raceId", "driverId"], "left")
        .groupBy("raceId", "driverId", "stop", F.col("milliseconds").alias("stop_ms"))
        .agg(F.coalesce(F.max_by("lap_end", F.when(F.col("own_lap") <= F.col("lap"), F.col("own_lap"))), F.lit(0)).alias("stop_end"))
        .withColumn("stop_start", F.col("stop_end") - F.col("stop_ms"))
    )

    def bins(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(F.greatest(start, F.lit(0)) / bin_ms), F.floor(end / bin_ms)))

    under_way = laps.where("milliseconds > 0").select(
        "raceId", F.col("driverId").alias("other"), F.col("milliseconds").alias("lap_ms"), "lap_end",
        bins(F.col("lap_end") - F.col("milliseconds"), F.col("lap_end")).alias("bin"))
    standing = ends.where("stop_ms > 0 AND stop_end > 0").withColumn("bin", bins(F.col("stop_start"), F.col("stop_end")))
    # Computed where laps and stops have met, so that it isn't shuffled with every lap.
    lap_start = F.col("lap_end") - F.col("lap_ms")
    first_shared = F.floor(F.greatest("stop_start", lap_start, F.lit(0)) / bin_ms)
    met = standing.join(under_way, ["raceId", "bin"]).where(
        (F.col("other") != F.col("driverId")) & (lap_start < F.col("stop_end"))
        & (F.col("lap_end") > F.col("stop_start")) & (F.col("bin") == first_shared)
    ).groupBy("raceId", "driverId", "stop").agg(F.count(F.lit(1)).alias("laps"), F.avg("lap_ms").alias("mean_lap_ms"))
    return stops.join(met, ["raceId", "driverId", "stop"], "left").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop",
        F.coalesce("laps", F.lit(0)).alias("other_laps"), "mean_lap_ms")


def race_gap_chart(lap_times: DataFrame) -> DataFrame:
    """Time since the start, and gaps to the leader and the car ahead, of every car at the end of each lap.

    A car with a missing lap has no time from there on, and so no gaps."""
    car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    from_first = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    laps = _lap_intervals(lap_times).select(
        "raceId", "driverId", "lap",
        F.when(F.count(from_first).over(car) == F.col("lap"), F.sum(from_first).over(car)).alias("elapsed_ms"))
    lap = Window.partitionBy("raceId", "lap")
    ahead = F.max("elapsed_ms").over(lap.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1))
    return laps.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "elapsed_ms",
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(lap)).alias("gap_to_leader_ms"),
        F.when(F.col("elapsed_ms").isNotNull(), F.col("elapsed_ms") - ahead).alias("gap_ahead_ms"))


def retirement_curve(clean: DataFrame, races: DataFrame) -> DataFrame:
    """Share of cars still running after each number of laps, per circuit (product-limit estimate).

    A car that finished a shorter race leaves the count without having
    retired. Results are counted per circuit and lap first; the windows run
    over those counts."""
    counts = clean.select("raceId", "laps", "positionText").join(races.select("raceId", "circuitId"), "raceId").groupBy(
        F.col("circuitId").alias("circuit_id"), "laps").agg(
        F.count(F.lit(1)).alias("cars"), count_if(F.col("positionText") == "R").alias("retired"))
    circuit = Window.partitionBy("circuit_id")
    at_risk = counts.withColumn("at_risk", F.sum("cars").over(circuit.orderBy(F.desc("laps"))))
    surviving = F.product(1 - F.col("retired") / F.col("at_risk")).over(circuit.orderBy("laps"))
    return at_risk.select("circuit_id", "laps", "at_risk", "retired", surviving.alias("share_running"))


#: Names of the groupings by the keys they leave out: 4 season, 2 team, 1 driver.
_LEVELS = ("season+team+driver", "season+team", "season+driver", "season", "team+driver", "team", "driver", "all")


def standings_by_level(race_results: DataFrame) -> DataFrame:
    """Points and wins by season, team and driver, with every subtotal up to the all-time total.

    ``level`` names what a row is grouped by, which tells a missing name from
    a subtotal. Results are summed per season, team and driver once; all
    subtotals are made from those sums."""
    driver = F.struct("driver_name", "driver_nationality")
    entries = race_results.groupBy("race_year", "team", driver.alias("driver")).agg(
        F.sum(F.col("points").cast("double")).alias("points"), count_if(F.col("position") == 1).alias("wins"))
    level = F.element_at(F.array(*map(F.lit, _LEVELS)), (F.grouping_id() + 1).cast("int"))
    return entries.cube("race_year", "team", "driver").agg(
        level.alias("level"), F.sum("points").alias("total_points"), F.coalesce(F.sum("wins"), F.lit(0)).alias("wins")
    ).select("level", "race_year", "team", "driver.driver_name", "driver.driver_nationality", "total_points", "wins")


# ---------------------------------------------------------------------------
# Reports over raw feeds, and the same in SQL
# ---------------------------------------------------------------------------


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_results(read_raw_table(spark, tables_dir, "results"))


def teammate_head_to_head_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return teammate_head_to_head(_clean(spark, tables_dir), read_raw_table(spark, tables_dir, "races"))


def laps_during_stops_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return laps_during_stops(read_raw_table(spark, tables_dir, "pit_stops"), read_raw_table(spark, tables_dir, "lap_times"))


def race_gap_chart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_gap_chart(read_raw_table(spark, tables_dir, "lap_times"))


def retirement_curve_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retirement_curve(_clean(spark, tables_dir), read_raw_table(spark, tables_dir, "races"))


def standings_by_level_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings_by_level(racing.race_results_from_tables(spark, tables_dir))


TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH e AS (SELECT c.raceId, c.constructorId, c.driverId, min(c.positionOrder) AS place, any_value(r.year) AS race_year
           FROM ({CLEAN_RESULTS_SQL}) c JOIN races r USING (raceId)
           WHERE constructorId IS NOT NULL GROUP BY ALL)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races_together, count(*) FILTER (a.place < b.place) AS a_ahead, count(*) FILTER (a.place > b.place) AS b_ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY ALL
"""

LAPS_DURING_STOPS_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_times),
s AS (SELECT DISTINCT raceId, driverId, stop, lap, milliseconds AS ms FROM pit_stops),
lap_span AS (SELECT *, sum(ms) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS lap_end FROM l),
stop_span AS (
    SELECT s.raceId, s.driverId, s.stop, s.ms, coalesce(sum(l.ms), 0) AS stop_end
    FROM s LEFT JOIN l ON s.raceId = l.raceId AND s.driverId = l.driverId AND l.lap <= s.lap GROUP BY ALL)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, count(l.ms) AS other_laps, avg(l.ms) AS mean_lap_ms
FROM stop_span s LEFT JOIN lap_span l ON s.raceId = l.raceId AND s.driverId <> l.driverId
 AND least(s.stop_end, l.lap_end) > greatest(s.stop_end - s.ms, l.lap_end - l.ms)
GROUP BY ALL
"""

RACE_GAP_CHART_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_times),
e AS (SELECT a.raceId, a.driverId, a.lap, CASE WHEN count(b.lap) = a.lap THEN sum(b.ms) END::BIGINT AS elapsed_ms
      FROM l a LEFT JOIN l b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap BETWEEN 1 AND a.lap
      GROUP BY a.raceId, a.driverId, a.lap)
SELECT e.raceId AS race_id, e.driverId AS driver_id, e.lap, e.elapsed_ms,
       e.elapsed_ms - min(o.elapsed_ms) AS gap_to_leader_ms,
       e.elapsed_ms - max(o.elapsed_ms) FILTER (o.elapsed_ms < e.elapsed_ms) AS gap_ahead_ms
FROM e JOIN e o ON e.raceId = o.raceId AND e.lap = o.lap
GROUP BY e.raceId, e.driverId, e.lap, e.elapsed_ms
"""

RETIREMENT_CURVE_SQL = f"""
WITH c AS (SELECT r.circuitId, c.laps, c.positionText = 'R' AS out FROM ({CLEAN_RESULTS_SQL}) c JOIN races r USING (raceId)),
p AS (SELECT a.circuitId, a.laps, count(*) AS at_risk, count(*) FILTER (b.laps = a.laps AND b.out) AS retired
      FROM (SELECT DISTINCT circuitId, laps FROM c) a JOIN c b ON a.circuitId = b.circuitId AND b.laps >= a.laps GROUP BY ALL)
SELECT p.circuitId AS circuit_id, p.laps, p.at_risk, p.retired, product(1 - q.retired / q.at_risk) AS share_running
FROM p JOIN p q ON p.circuitId = q.circuitId AND q.laps <= p.laps GROUP BY ALL
"""

STANDINGS_BY_LEVEL_SQL = "WITH rr AS (" + RACE_RESULTS_SQL + ")" + " UNION ALL ".join(
    f"""
SELECT '{"+".join(chosen) or "all"}' AS level, {"race_year" if "season" in chosen else "NULL::INT"} AS race_year,
       {"team" if "team" in chosen else "NULL"} AS team, {"driver_name" if "driver" in chosen else "NULL"} AS driver_name,
       {"driver_nationality" if "driver" in chosen else "NULL"} AS driver_nationality,
       sum(points)::DOUBLE AS total_points, count(*) FILTER (position = 1) AS wins
FROM rr GROUP BY ALL"""
    for chosen in (("season", "team", "driver"), ("season", "team"), ("season", "driver"), ("team", "driver"),
                   ("season",), ("team",), ("driver",), ())
)
