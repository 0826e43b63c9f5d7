"""Racing analytics over the clean results and the timing feeds.

"Clean results" are each race's latest delivery with exact repeats
collapsed: one row per result. Lap and pit-stop feeds may carry re-sent
rows, which are exact copies, so every lap statistic works over distinct
(race, driver, lap) rows.

Scale notes. A driver may hold a large share of results and laps, so no
operator here partitions by driver alone over raw rows: aggregates combine
on the map side first, per-race minima are found by a partial aggregate and
joined back on (race, time) rather than by a window over every lap, and
windows are keyed by (race, driver) or run over per-race summaries whose
size does not grow with the number of laps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.relational import count_if
from strata.session import ensure_checkpoint_dir

# ---------------------------------------------------------------------------
# Clean inputs
# ---------------------------------------------------------------------------


def latest_results(results: DataFrame) -> DataFrame:
    """Per race, the rows of its latest delivery, with exact repeats
    collapsed to one row per result. Columns stay as delivered.

    One shuffle: the window partitions by race, and the de-duplication on
    (race, result) reuses that partitioning.
    """
    newest = F.max("file_date").over(Window.partitionBy("raceId"))
    latest = results.withColumn("_newest", newest).where(F.col("file_date") == F.col("_newest"))
    return latest.drop("_newest").dropDuplicates(["raceId", "resultId"]).select(*results.columns)


def distinct_laps(lap_times: DataFrame) -> DataFrame:
    """One row per (race, driver, lap); re-sent laps are exact copies."""
    return lap_times.dropDuplicates(["raceId", "driverId", "lap"])


def lap_times_dedup(lap_times: DataFrame) -> DataFrame:
    return distinct_laps(lap_times).select("raceId", "driverId", "lap", "position", "time",
                                           "milliseconds")


# ---------------------------------------------------------------------------
# Results
# ---------------------------------------------------------------------------


def results_per_race(processed_results: DataFrame) -> DataFrame:
    """Rows per race of the loaded results (the check run after a load)."""
    return processed_results.groupBy("race_id").agg(F.count(F.lit(1)).alias("result_count"))


def driver_career_summary(clean: DataFrame, races: DataFrame) -> DataFrame:
    """Career totals per driver over clean results of known races."""
    joined = clean.select("raceId", "driverId", "position", "points").join(
        races.select("raceId", "year"), "raceId", "inner"
    )
    return joined.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.count_distinct("raceId").alias("races"),
        count_if(F.col("position") == 1).alias("wins"),
        count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("total_points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def positions_gained(clean: DataFrame) -> DataFrame:
    """Grid slot minus finishing position for classified cars that started
    from the grid (grid 0 is a pit-lane start and is left out)."""
    kept = clean.where(F.col("position").isNotNull() & (F.col("grid") > 0))
    return kept.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "grid", "position",
        (F.col("grid") - F.col("position")).alias("positions_gained"),
    )


def qualifying_vs_finish(qualifying: DataFrame, clean: DataFrame) -> DataFrame:
    """Per qualifying position: entries, wins and mean finishing order."""
    joined = qualifying.select("raceId", "driverId", "position").join(
        clean.select("raceId", "driverId", F.col("position").alias("finish"), "positionOrder"),
        ["raceId", "driverId"],
        "inner",
    )
    return joined.groupBy(F.col("position").alias("qualifying_position")).agg(
        F.count(F.lit(1)).alias("entries"),
        count_if(F.col("finish") == 1).alias("wins"),
        F.avg("positionOrder").alias("mean_finish"),
    )


def running_sum(df: DataFrame, partition: list[str], order: list[str], value: str,
                block: Column, name: str) -> DataFrame:
    """Running sum of ``value`` within ``partition`` in ``order`` (peers with
    equal order values share a total), computed in two phases so that no
    single partition has to hold a hot group.

    ``block`` must never decrease along ``order`` within a partition (for
    example the month of a date ordered by date). Rows are summed per
    block first (a small table), the blocks' running totals give each
    block's offset, and the final window is keyed by (partition, block).
    """
    return _running(df, partition, order, value, block, name, "sum")


def running_max(df: DataFrame, partition: list[str], order: list[str], value: str,
                block: Column, name: str) -> DataFrame:
    """Running maximum, split into blocks like :func:`running_sum`."""
    return _running(df, partition, order, value, block, name, "max")


def _running(df: DataFrame, partition: list[str], order: list[str], value: str,
             block: Column, name: str, how: str) -> DataFrame:
    agg = F.sum if how == "sum" else F.max
    keyed = df.withColumn("_block", block)
    block_totals = keyed.groupBy(*partition, "_block").agg(agg(value).alias("_block_value"))
    before = agg("_block_value").over(
        Window.partitionBy(*partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = block_totals.withColumn("_offset", before).drop("_block_value")
    within = agg(value).over(Window.partitionBy(*partition, "_block").orderBy(*order))
    if how == "sum":
        combined = F.coalesce(F.col("_offset"), F.lit(0.0)) + within
    else:
        combined = F.greatest(F.col("_offset"), within)
    return (
        keyed.join(offsets, [*partition, "_block"], "inner")
        .withColumn(name, combined)
        .drop("_block", "_offset")
    )


def season_points_progression(clean: DataFrame, races: DataFrame) -> DataFrame:
    """Running season points of every driver after each of their races.

    Races are ordered by date, then id. The running total is computed per
    (season, driver) in two phases split by calendar month, so a driver who
    holds a large share of a season's results is still spread over a task
    for each month. A season may run past New Year.
    """
    joined = clean.select("raceId", "driverId", "points").join(
        races.select("raceId", "year", "date"), "raceId", "inner"
    )
    pts = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    rows = joined.select(
        F.col("year").alias("race_year"),
        F.col("raceId").alias("race_id"),
        F.col("date").alias("race_date"),
        F.col("driverId").alias("driver_id"),
        pts.alias("points"),
    )
    return running_sum(
        rows, ["race_year", "driver_id"], ["race_date", "race_id"], "points",
        F.year("race_date") * 12 + F.month("race_date"), "cumulative_points",
    ).select("race_year", "race_id", "race_date", "driver_id", "points", "cumulative_points")


def _block_levels(season_races: Column) -> Column:
    """The levels of race blocks of a season: 0 for single races, up to one that holds the season."""
    return F.sequence(F.lit(0), F.ceil(F.log2(season_races)).cast("int"))


def _covering_blocks(start: Column, end: Column, levels: Column) -> Column:
    """The fewest aligned blocks of 1, 2, 4... races that together cover the
    races from ``start`` up to, but not including, ``end``."""
    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        first, last = F.ceil(start / size), F.floor(end / size)
        block = [F.struct(level.alias("level"), number.alias("number")) for number in (first, last - 1)]
        return F.array(F.when((first < last) & (first % 2 == 1), block[0]),
                       F.when((first < last) & (last % 2 == 1), block[1]))

    return F.filter(F.flatten(F.transform(levels, at_level)), lambda block: block.isNotNull())


def championship_leader_after_race(clean: DataFrame, races: DataFrame) -> DataFrame:
    """Driver(s) with the most season points after each race.

    A total stands from the race that set it until the driver's next race.
    Pairing every race with every standing total would grow with the square
    of a season, so each total is filed under the few blocks of races that
    cover its time, and each race looks up the blocks that contain it: the
    work grows with the logarithm of a season's races. Points may also be
    taken away. The progression feeds several steps, so it is checkpointed
    to the shared folder once rather than recomputed.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    prog = season_points_progression(clean, races).checkpoint(eager=True)
    season = Window.partitionBy("race_year")
    numbered = prog.select("race_year", "race_id", "race_date").distinct().select(
        "race_year", "race_id",
        (F.row_number().over(season.orderBy("race_date", "race_id")) - 1).alias("race_number"),
        F.count(F.lit(1)).over(season).alias("season_races"),
    )
    following = F.lead("race_number").over(Window.partitionBy("race_year", "driver_id").orderBy("race_number"))
    totals = (
        prog.select("race_year", "race_id", "driver_id", F.col("cumulative_points").alias("total")).distinct()
        .join(numbered, ["race_year", "race_id"])
        .withColumn("until", F.coalesce(following, "season_races"))
        .select("race_year", "driver_id", "total",
                F.explode(_covering_blocks(F.col("race_number"), F.col("until"), _block_levels(F.col("season_races"))))
                .alias("block"))
    )
    containing = F.transform(_block_levels(F.col("season_races")), lambda level: F.struct(
        level.alias("level"), F.floor(F.col("race_number") / F.pow(F.lit(2.0), level)).alias("number")))
    lookups = numbered.select("race_year", "race_id", F.explode(containing).alias("block"))
    best = totals.groupBy("race_year", "block").agg(F.max("total").alias("best"))
    leading = lookups.join(best, ["race_year", "block"]).groupBy("race_year", "race_id").agg(
        F.max("best").alias("total"))
    return (
        lookups.join(leading, ["race_year", "race_id"])
        .join(totals, ["race_year", "block", "total"])
        .select("race_year", "race_id", "driver_id", F.col("total").alias("leader_points"))
    )


# ---------------------------------------------------------------------------
# Laps and pit stops
# ---------------------------------------------------------------------------


def _rows_at_minimum(lap_times: DataFrame, group_col: str, groups: DataFrame | None = None) -> DataFrame:
    """Distinct laps whose time equals their group's minimum.

    The minimum per race is a partial aggregate (one row per race per map
    task crosses the network); laps are then matched to the small table of
    (race, best time), so the lap rows themselves are never shuffled in
    full. With ``groups`` (race to group, for example circuit) the minimum
    is taken per group over the races' minima.
    """
    per_race = lap_times.groupBy("raceId").agg(F.min("milliseconds").alias("race_best"))
    if groups is None:
        best = per_race.select("raceId", F.col("race_best").alias("milliseconds"))
    else:
        keyed = per_race.join(groups.select("raceId", group_col), "raceId", "inner")
        group_best = keyed.groupBy(group_col).agg(F.min("race_best").alias("group_best"))
        best = keyed.join(group_best, group_col).where(F.col("race_best") == F.col("group_best")).select(
            "raceId", F.col("group_best").alias("milliseconds")
        )
    hits = lap_times.join(best, ["raceId", "milliseconds"], "inner")
    return hits.dropDuplicates(["raceId", "driverId", "lap"])


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Every (race, driver, lap) with the race's smallest lap time."""
    return _rows_at_minimum(lap_times, "raceId").select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap", "milliseconds", "time",
    )


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """The all-time fastest lap(s) at each circuit, with race, season,
    driver and lap."""
    race_dim = races.select("raceId", "circuitId", "year")
    hits = _rows_at_minimum(lap_times, "circuitId", race_dim)
    return hits.join(race_dim, "raceId", "inner").select(
        F.col("circuitId").alias("circuit_id"),
        "milliseconds",
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("driverId").alias("driver_id"),
        "lap",
    )


def driver_race_pace(lap_times: DataFrame) -> DataFrame:
    """Laps timed, mean, best and total lap time per race and driver."""
    laps = distinct_laps(lap_times)
    return laps.groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")
    ).agg(
        F.count(F.lit(1)).alias("lap_count"),
        F.avg("milliseconds").alias("mean_lap_ms"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.sum("milliseconds").alias("total_ms"),
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Laps on which each car gained or lost running position, and the net
    change from its first to its last lap.

    Re-sent laps are exact copies and need not be dropped first: sorted by
    lap, only the first copy follows the lap before."""
    laps = lap_times.repartition("raceId", "driverId")
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    steps = laps.select(
        "raceId", "driverId", "lap", "position",
        F.when(prev_lap == F.col("lap") - 1, prev_pos).alias("prev_position"),
    )
    comparable = F.col("prev_position").isNotNull() & F.col("position").isNotNull()
    return steps.groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")
    ).agg(
        count_if(comparable & (F.col("position") < F.col("prev_position"))).alias("laps_gained"),
        count_if(comparable & (F.col("position") > F.col("prev_position"))).alias("laps_lost"),
        (F.min_by("position", "lap") - F.max_by("position", "lap")).cast("int").alias("net_change"),
    )


def lap_time_quantiles(lap_times: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile lap time of every race.

    The quantile sketch merges partial summaries, so no race's laps are
    gathered in one place; the rank error is at most lap_count/accuracy,
    0.1% of a race's laps at the default (smaller sketches than Spark's
    default of 10000, and well inside a 1% tolerance).
    """
    laps = distinct_laps(lap_times)
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return laps.groupBy(F.col("raceId").alias("race_id")).agg(
        F.count(F.lit(1)).alias("lap_count"), q.alias("_q")
    ).select(
        "race_id", "lap_count",
        F.col("_q")[0].cast("int").alias("p50_ms"),
        F.col("_q")[1].cast("int").alias("p90_ms"),
    )


def distinct_drivers_per_season_approx(lap_times: DataFrame, races: DataFrame,
                                       lg_config_k: int = 14) -> DataFrame:
    """Approximate number of drivers with a timed lap per season.

    Laps are first reduced to (race, driver) pairs by a partial aggregate,
    then counted per season with a mergeable HyperLogLog sketch of 2^k
    buckets (relative standard error about 1.04 / sqrt(2^k), 0.8% at the
    default k=14). Small counts are kept as exact hash coupons, so they come
    out exact."""
    cars = lap_times.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("_n"))
    joined = cars.join(races.select("raceId", "year"), "raceId", "inner")
    return joined.groupBy(F.col("year").alias("race_year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driverId", lg_config_k)).alias("approx_drivers")
    )


def pit_stop_summary(pit_stops: DataFrame, clean: DataFrame) -> DataFrame:
    """Stop count, mean and fastest stop per race and constructor; each
    stop takes the constructor of the driver's clean result in that race."""
    stops = pit_stops.dropDuplicates(["raceId", "driverId", "stop"]).select(
        "raceId", "driverId", "milliseconds"
    )
    teams = clean.select("raceId", "driverId", "constructorId").distinct()
    joined = stops.join(teams, ["raceId", "driverId"], "inner")
    return joined.groupBy(
        F.col("raceId").alias("race_id"), F.col("constructorId").alias("constructor_id")
    ).agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.avg("milliseconds").alias("mean_stop_ms"),
        F.min("milliseconds").alias("min_stop_ms"),
    )


def duration_ms(col) -> Column:
    """'ss.mmm' or 'm:ss.mmm' duration text as milliseconds; NULL when the
    text is not such a duration. Decimal arithmetic keeps it exact."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, ":")
    minutes = F.when(F.size(parts) == 2, parts[0].try_cast("int")).when(F.size(parts) == 1, F.lit(0))
    seconds = F.element_at(parts, -1).try_cast("decimal(9,3)")
    valid = c.rlike(r"^([0-9]+:)?[0-9]{1,2}\.[0-9]{1,3}$")
    return F.when(valid, (minutes * 60000 + seconds * 1000).cast("bigint"))


def pit_stop_duration_check(pit_stops: DataFrame) -> DataFrame:
    """Distinct pit stops whose duration text does not give their
    milliseconds (or cannot be read), with the value the text gives."""
    stops = pit_stops.dropDuplicates(["raceId", "driverId", "stop"])
    parsed = stops.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "duration",
        "milliseconds", duration_ms("duration").alias("parsed_ms"),
    )
    return parsed.where(~F.col("parsed_ms").eqNullSafe(F.col("milliseconds").cast("bigint")))


# ---------------------------------------------------------------------------
# Reference checks
# ---------------------------------------------------------------------------

QUARANTINE_COLUMNS = ["resultId", "raceId", "driverId", "constructorId", "file_date", "reason"]


def classify_result_references(results: DataFrame, races: DataFrame, drivers: DataFrame,
                               constructors: DataFrame) -> DataFrame:
    """Every results row with ``reason``: the first failing reference check
    (unknown race, then unknown driver, then missing or unknown
    constructor), or NULL when all pass. Presence is tested with flags from
    the dimension keys, so each check is one left join."""
    def keys(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag, F.lit(True))

    flagged = (
        results.join(keys(races, "raceId", "_race_ok"), "raceId", "left")
        .join(keys(drivers, "driverId", "_driver_ok"), "driverId", "left")
        .join(keys(constructors, "constructorId", "_team_ok"), "constructorId", "left")
    )
    reason: Column = (
        F.when(F.col("_race_ok").isNull(), F.lit("unknown_race"))
        .when(F.col("_driver_ok").isNull(), F.lit("unknown_driver"))
        .when(F.col("_team_ok").isNull(), F.lit("unknown_constructor"))
    )
    return flagged.withColumn("reason", reason).select(*results.columns, "reason")


# ---------------------------------------------------------------------------
# Data-quality profiles of raw feeds
# ---------------------------------------------------------------------------


def feed_repeats(name: str, df: DataFrame) -> DataFrame:
    """Rows and distinct rows of one feed, in one aggregation: rows are
    grouped by every column (NULLs equal, structs compared field by field)
    and the group sizes summed."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_row_count"),
    )


def column_nulls(name: str, df: DataFrame) -> DataFrame:
    """NULLs per top-level column of one feed, from one pass: one aggregate
    row, unpivoted to one row per column."""
    aggs = [F.count(F.lit(1)).alias("row_count")] + [
        count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(
        f"'{name}' AS table_name",
        f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)",
        "row_count",
    )
