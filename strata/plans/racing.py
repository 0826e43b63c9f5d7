"""Racing pipeline: raw feeds -> processed layer -> presentation tables.

Every loader is split in two: a pure DataFrame-to-DataFrame transform that
gives the processed rows, and a job that reads the raw delivery with its
declared schema, applies the transform, writes the processed dataset and
reads it back. Reports (race results, standings) are pure transforms over
processed DataFrames plus a job that writes them.

Results arrive as dated deliveries and a race may be delivered again later
in full (for example after penalties). The processed results dataset is
partitioned by race, and each race holds exactly the rows of its latest
delivery. All deliveries are applied in one job: each race's newest
delivery is found with a window over the race, and only those races'
partitions are replaced.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import combine_date_time, run_timestamp
from strata.functions.text import full_name
from strata.layout import Layout
from strata.operators import catalog
from strata.session import ensure_checkpoint_dir, path_exists
from strata.operators.relational import count_if
from strata.sources import feeds, sinks
from strata.sources.readers import (
    few_listing_tasks,
    read_all_deliveries,
    read_csv_checked,
    read_delivery,
    read_feed,
    read_parquet,
    read_raw_table,
)

# ---------------------------------------------------------------------------
# Processed-layer transforms (pure)
# ---------------------------------------------------------------------------


def processed_circuits(raw: DataFrame, data_source: str, file_date: str,
                       now: _dt.datetime | None = None) -> DataFrame:
    """Snake-case names, ``url`` dropped, lineage and load time added."""
    return raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
        F.lit(data_source).cast("string").alias("data_source"),
        F.lit(file_date).cast("string").alias("file_date"),
        run_timestamp(now).alias("ingestion_date"),
    )


def processed_races(raw: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Races with date and time combined into ``race_timestamp``; no
    lineage columns are kept."""
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        combine_date_time("date", "time").alias("race_timestamp"),
        run_timestamp(now).alias("ingestion_date"),
    )


def processed_constructors(raw: DataFrame, data_source: str, file_date: str,
                           now: _dt.datetime | None = None) -> DataFrame:
    return raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality",
        run_timestamp(now).alias("ingestion_date"),
        F.lit(data_source).cast("string").alias("data_source"),
        F.lit(file_date).cast("string").alias("file_date"),
    )


def processed_drivers(raw: DataFrame, data_source: str, file_date: str,
                      now: _dt.datetime | None = None) -> DataFrame:
    """The name struct collapses to 'forename surname' (NULL if either part
    is NULL); ``dob`` stays text as delivered."""
    return raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number", "code",
        full_name("name").alias("name"),
        "dob", "nationality", "url",
        run_timestamp(now).alias("ingestion_date"),
        F.lit(data_source).cast("string").alias("data_source"),
        F.lit(file_date).cast("string").alias("file_date"),
    )


RESULT_RENAMES = {
    "resultId": "result_id",
    "raceId": "race_id",
    "driverId": "driver_id",
    "constructorId": "constructor_id",
    "positionText": "position_text",
    "positionOrder": "position_order",
    "fastestLap": "fastest_lap",
    "fastestLapTime": "fastest_lap_time",
    "fastestLapSpeed": "fastest_lap_speed",
}

RESULT_COLUMNS = [
    "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
    "position_text", "position_order", "points", "laps", "time", "milliseconds",
    "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed",
]


def processed_results(raw: DataFrame, data_source: str,
                      now: _dt.datetime | None = None) -> DataFrame:
    """Result rows renamed to snake case with ``statusId`` dropped;
    ``file_date`` (the row's delivery) is kept."""
    renamed = raw.withColumnsRenamed(RESULT_RENAMES)
    return renamed.select(
        *RESULT_COLUMNS,
        F.lit(data_source).cast("string").alias("data_source"),
        F.col("file_date").cast("string").alias("file_date"),
        run_timestamp(now).alias("ingestion_date"),
    )


def latest_delivery_rows(df: DataFrame, race_col: str = "race_id",
                         date_col: str = "file_date") -> DataFrame:
    """Per race, every row of the race's latest delivery, repeats included.

    One shuffle on the race key; a race holds a bounded number of rows, so
    no window partition grows with a hot driver or a hot delivery.
    """
    newest = F.max(date_col).over(Window.partitionBy(race_col))
    return df.withColumn("_newest", newest).where(F.col(date_col) == F.col("_newest")).drop("_newest")


def processed_pit_stops(raw: DataFrame, data_source: str,
                        now: _dt.datetime | None = None) -> DataFrame:
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop", "lap", "time", "duration", "milliseconds",
        run_timestamp(now).alias("ingestion_date"),
        F.lit(data_source).cast("string").alias("data_source"),
    )


def processed_lap_times(raw: DataFrame, data_source: str,
                        now: _dt.datetime | None = None) -> DataFrame:
    return raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap", "position", "time", "milliseconds",
        run_timestamp(now).alias("ingestion_date"),
        F.lit(data_source).cast("string").alias("data_source"),
    )


def processed_qualifying(raw: DataFrame, data_source: str,
                         now: _dt.datetime | None = None) -> DataFrame:
    return raw.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number", "position", "q1", "q2", "q3",
        run_timestamp(now).alias("ingestion_date"),
        F.lit(data_source).cast("string").alias("data_source"),
    )


# ---------------------------------------------------------------------------
# Presentation transforms (pure)
# ---------------------------------------------------------------------------

RACE_RESULTS_COLUMNS = [
    "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
    "points", "position", "created_date",
]


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                 drivers: DataFrame, constructors: DataFrame,
                 now: _dt.datetime | None = None) -> DataFrame:
    """Denormalise processed results with their race, circuit, driver and
    constructor. All joins are inner: a NULL or unknown key drops the row,
    and a duplicated dimension key multiplies it.

    Only the needed columns of each side enter the joins, so every scan
    reads just those columns. The small dimensions are broadcast by Spark's
    size check; the races side is joined to its circuit first so results
    are joined to one race dimension.
    """
    race_dim = races.select(
        "race_id", "circuit_id", "race_year",
        F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"),
    ).join(
        circuits.select("circuit_id", F.col("location").alias("circuit_location")),
        "circuit_id",
        "inner",
    )
    driver_dim = drivers.select(
        "driver_id",
        F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team_dim = constructors.select("constructor_id", F.col("name").alias("team"))
    facts = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position",
    )
    joined = (
        facts.join(race_dim, "race_id", "inner")
        .join(driver_dim, "driver_id", "inner")
        .join(team_dim, "constructor_id", "inner")
    )
    return joined.select(
        *RACE_RESULTS_COLUMNS[:-1], run_timestamp(now).alias("created_date")
    )


def _standings(race_results_df: DataFrame, keys: Sequence[str], wins_order: str) -> DataFrame:
    if wins_order not in ("asc", "desc"):
        raise ValueError("wins_order must be 'asc' or 'desc'")
    totals = race_results_df.groupBy(*keys).agg(
        F.sum("points").alias("total_points"),
        count_if(F.col("position") == 1).alias("wins"),
    )
    wins = F.col("wins").asc() if wins_order == "asc" else F.col("wins").desc()
    order: list[Column] = [F.col("total_points").desc_nulls_last(), wins]
    ranked = rank_by_key_counts(totals, "race_year", ["total_points", "wins"], order)
    return ranked.select(*keys, "total_points", "wins", "rank")


def rank_by_key_counts(df: DataFrame, partition: str, order_cols: Sequence[str],
                       order: Sequence[Column]) -> DataFrame:
    """``rank()`` within ``partition`` by ``order`` (ties share a rank, the
    next rank skips), without holding a partition's rows in one task.

    Rows are counted per distinct order key; a key's rank is one plus the
    rows of strictly better keys, from a window over that small table of
    keys (its size is bounded by the distinct points and wins values of a
    season, not by the number of drivers). The rank is joined back on the
    key, NULL keys matching NULL keys.
    """
    counts = df.groupBy(partition, *order_cols).agg(F.count(F.lit(1)).alias("_n"))
    better = Window.partitionBy(partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(
        "rank", (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int")
    ).drop("_n")
    cond = F.col(f"r.{partition}") == F.col(f"k.{partition}")
    for c in order_cols:
        cond = cond & F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}"))
    return df.alias("r").join(ranks.alias("k"), cond, "inner").select("r.*", "k.rank")


def driver_standings(race_results_df: DataFrame, wins_order: str = "asc") -> DataFrame:
    """Points, wins and rank per season, driver name, nationality and team.

    Rank orders a season by points (NULL last), then by wins ascending by
    default: on equal points the driver with fewer wins ranks higher, which
    is how these standings are published; ``wins_order="desc"`` ranks the
    driver with more wins higher instead. A driver who changed team has one
    row per team.

    The aggregate is partial on the map side, so a driver holding a large
    share of results costs no skew; the rank is computed over the distinct
    (points, wins) keys of each season and joined back, so no season's
    drivers are sorted in one task.
    """
    return _standings(
        race_results_df, ["race_year", "driver_name", "driver_nationality", "team"], wins_order
    )


def constructor_standings(race_results_df: DataFrame, wins_order: str = "asc") -> DataFrame:
    """Points, wins and rank per season and team."""
    return _standings(race_results_df, ["race_year", "team"], wins_order)


def race_classification(race_results_df: DataFrame, race_year: int, race_name: str) -> DataFrame:
    """One race's rows (all races of that season sharing the name), ordered
    by points descending with NULL last."""
    return race_results_df.where(
        (F.col("race_year") == F.lit(race_year)) & (F.col("race_name") == F.lit(race_name))
    ).orderBy(F.col("points").desc_nulls_last())


def driver_points_and_races(race_results_df: DataFrame, race_year: int) -> DataFrame:
    """Per driver name in one season: total points and distinct race names."""
    return (
        race_results_df.where(F.col("race_year") == F.lit(race_year))
        .groupBy("driver_name")
        .agg(
            F.sum("points").alias("total_points"),
            F.count_distinct("race_name").alias("distinct_race_names"),
        )
    )


def multi_season_driver_points(race_results_df: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Total points per season and driver name for a list of seasons."""
    return (
        race_results_df.where(F.col("race_year").isin(list(seasons)))
        .groupBy("race_year", "driver_name")
        .agg(F.sum("points").alias("total_points"))
    )


def circuits_with_season_races(circuits: DataFrame, races: DataFrame, race_year: int) -> DataFrame:
    """One row per race of a season with its circuit; the season filter is
    applied before the join and reaches the races scan (and prunes the
    year partitions of a processed races dataset)."""
    season = races.where(F.col("race_year") == F.lit(race_year)).select(
        "race_id", "race_year", "round", "circuit_id",
        F.col("name").alias("race_name"), "race_timestamp",
    )
    circuit_cols = circuits.select(
        "circuit_id", "circuit_ref", F.col("name").alias("circuit_name"), "location",
        "country", "latitude", "longitude", "altitude",
    )
    return circuit_cols.join(season, "circuit_id", "inner").select(
        "circuit_id", "circuit_ref", "circuit_name", "location", "country", "latitude",
        "longitude", "altitude", "race_id", "race_year", "round", "race_name", "race_timestamp",
    )


# ---------------------------------------------------------------------------
# Jobs over a lake layout
# ---------------------------------------------------------------------------


def ingest_circuits(spark: SparkSession, layout: Layout, data_source: str, file_date: str,
                    now: _dt.datetime | None = None) -> DataFrame:
    raw = read_feed(spark, layout.raw, feeds.CIRCUITS, file_date)
    out = layout.processed_path("circuits")
    sinks.write_overwrite(processed_circuits(raw, data_source, file_date, now), out)
    return read_parquet(spark, out)


def ingest_races(spark: SparkSession, layout: Layout, data_source: str, file_date: str,
                 now: _dt.datetime | None = None) -> DataFrame:
    """Races partitioned by season; every earlier season folder is removed,
    including seasons absent from this delivery."""
    raw = read_feed(spark, layout.raw, feeds.RACES, file_date)
    out = layout.processed_path("races")
    sinks.write_partitioned_overwrite(processed_races(raw, now), out, ["race_year"])
    return read_processed_races(spark, out)


def read_processed_races(spark: SparkSession, path: str, race_year: int | None = None) -> DataFrame:
    """The year-partitioned races dataset with the columns in their loaded
    order and ``race_year`` typed INT. With ``race_year`` only that season's
    folder is read."""
    df = spark.read.schema(
        "race_id BIGINT, round INT, circuit_id BIGINT, name STRING, "
        "race_timestamp TIMESTAMP, ingestion_date TIMESTAMP, race_year INT"
    ).parquet(path)
    if race_year is not None:
        df = df.where(F.col("race_year") == F.lit(race_year))
    return df.select("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp",
                     "ingestion_date")


def ingest_constructors(spark: SparkSession, layout: Layout, data_source: str, file_date: str,
                        now: _dt.datetime | None = None) -> DataFrame:
    raw = read_feed(spark, layout.raw, feeds.CONSTRUCTORS, file_date)
    out = layout.processed_path("constructors")
    sinks.write_overwrite(processed_constructors(raw, data_source, file_date, now), out)
    return read_parquet(spark, out)


def ingest_drivers(spark: SparkSession, layout: Layout, data_source: str, file_date: str,
                   now: _dt.datetime | None = None) -> DataFrame:
    raw = read_feed(spark, layout.raw, feeds.DRIVERS, file_date)
    out = layout.processed_path("drivers")
    sinks.write_overwrite(processed_drivers(raw, data_source, file_date, now), out)
    return read_parquet(spark, out)


PROCESSED_RESULTS_SCHEMA = (
    "result_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, grid INT, "
    "position INT, position_text STRING, position_order INT, points FLOAT, laps INT, "
    "time STRING, milliseconds INT, fastest_lap INT, rank INT, fastest_lap_time STRING, "
    "fastest_lap_speed FLOAT, data_source STRING, file_date STRING, "
    "ingestion_date TIMESTAMP, race_id BIGINT"
)
PROCESSED_RESULTS_COLUMNS = RESULT_COLUMNS + ["data_source", "file_date", "ingestion_date"]


def read_processed_results(spark: SparkSession, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """The race-partitioned results dataset in its loaded column order, or
    only the given race ``folders`` of it."""
    with few_listing_tasks(spark):
        stored = spark.read.schema(PROCESSED_RESULTS_SCHEMA).option("basePath", path).parquet(*(folders or [path]))
    return stored.select(*PROCESSED_RESULTS_COLUMNS)


# (race_id, file_date) of every delivery applied. It lies within the dataset, under a name that readers of the dataset skip, and
# so goes when the dataset is dropped or overwritten.
DELIVERY_RECORD = "/_deliveries/races"


def _races_of_later_deliveries(spark: SparkSession, delivered: DataFrame, out: str) -> list[str]:
    """Folders of the stored races of ``delivered`` for which a later delivery is on record.

    The record finds them without opening the folder of every stored race. A dataset that has none yet gets one first."""
    record = out + DELIVERY_RECORD
    if not path_exists(spark, f"{record}/_SUCCESS"):
        sinks.write_overwrite(read_processed_results(spark, out).select("race_id", "file_date").distinct(), record)
    applied = spark.read.schema("race_id BIGINT, file_date STRING").parquet(record)
    return _stored_race_folders(
        spark, applied.alias("a").join(delivered.alias("d"), "race_id").where("a.file_date > d.file_date"), out)


def _stored_race_folders(spark: SparkSession, races: DataFrame, out: str) -> list[str]:
    """Folders of those of ``races`` that are stored, found without listing all others."""
    folders = (f"{out}/race_id={row[0]}" for row in races.select("race_id").distinct().toLocalIterator())
    return [folder for folder in folders if path_exists(spark, folder)]


def newest_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """race_id and file_date of the newest delivery applied for each stored race, from the record."""
    applied = spark.read.schema("race_id BIGINT, file_date STRING").parquet(out + DELIVERY_RECORD)
    return applied.groupBy("race_id").agg(F.max("file_date").alias("file_date"))


def apply_results_deliveries(spark: SparkSession, deliveries: DataFrame, out: str,
                             data_source: str, now: _dt.datetime | None = None) -> None:
    """Apply any number of results deliveries to the processed dataset.

    ``deliveries`` are raw result rows with their ``file_date``. Within the
    batch each race keeps its latest delivery; a race already stored from a
    later delivery is left alone, so applying an old delivery again, or
    replaying everything, changes nothing. Only the partitions of the races
    written are replaced (dynamic partition overwrite, one job).
    """
    delivered = processed_results(deliveries, data_source, now).groupBy("race_id").agg(F.max("file_date").alias("file_date"))
    # Cluster by race once, over the write's parallelism: the window below
    # and the partitioned write both reuse this partitioning.
    deliveries = deliveries.repartition(sinks.write_parallelism(deliveries), "raceId")
    batch = latest_delivery_rows(processed_results(deliveries, data_source, now))
    newer = _races_of_later_deliveries(spark, delivered, out) if path_exists(spark, out) else []
    if newer:
        stored = (
            read_processed_results(spark, out, newer)
            .groupBy("race_id")
            .agg(F.max("file_date").alias("_stored_date"))
        )
        # Cut lineage so the write does not read the folder it replaces.
        ensure_checkpoint_dir(spark)
        stored = stored.checkpoint(eager=True)
        batch = (
            batch.join(stored, "race_id", "left")
            .where(F.col("_stored_date").isNull() | (F.col("file_date") >= F.col("_stored_date")))
            .drop("_stored_date")
        )
    # Recorded before the races are written, so that no race is ever stored
    # from a later delivery than the record shows.
    sinks.write_append(delivered.coalesce(1), out + DELIVERY_RECORD)
    # Rows are already clustered by race, so each race is written by one
    # task without another shuffle.
    sinks.replace_partitions(batch, out, ["race_id"], clustered=True)


def ingest_results(spark: SparkSession, layout: Layout, data_source: str,
                   file_dates: Sequence[str] | None = None,
                   now: _dt.datetime | None = None) -> DataFrame:
    """Load results deliveries incrementally; all of them when
    ``file_dates`` is None. Each delivery replaces exactly the races it
    contains."""
    load_results(spark, layout, data_source, file_dates, now)
    return read_processed_results(spark, layout.processed_path("results"))


def load_results(spark: SparkSession, layout: Layout, data_source: str,
                 file_dates: Sequence[str] | None = None,
                 now: _dt.datetime | None = None) -> None:
    """``ingest_results`` for jobs that do not read the results right after:
    even an unused DataFrame over them lists the folders of all races."""
    deliveries = read_all_deliveries(spark, layout.raw, feeds.RESULTS)
    if file_dates is not None:
        deliveries = deliveries.where(F.col("file_date").isin(list(file_dates)))
    apply_results_deliveries(spark, deliveries, layout.processed_path("results"), data_source, now)


def append_results_by_race(spark: SparkSession, layout: Layout, data_source: str,
                           now: _dt.datetime | None = None) -> DataFrame:
    """Append every delivery under race partitions, replacing nothing: a
    re-delivered race keeps one copy of its rows per delivery, so the
    dataset keeps every delivered row for audit. Deliveries that are stored
    already are skipped, so a second run adds nothing. ``ingest_results``
    keeps only each race's latest delivery."""
    deliveries = read_all_deliveries(spark, layout.raw, feeds.RESULTS)
    out = layout.processed_path("results_appended")
    if path_exists(spark, out):
        stored = read_processed_results(spark, out).select("file_date").distinct()
        deliveries = deliveries.join(
            stored, deliveries["file_date"].cast("string") == stored["file_date"], "left_anti")
    sinks.write_partitioned_append(processed_results(deliveries, data_source, now), out, ["race_id"])
    return read_processed_results(spark, out)


def ingest_pit_stops(spark: SparkSession, layout: Layout, data_source: str,
                     now: _dt.datetime | None = None) -> DataFrame:
    raw = read_feed(spark, layout.raw, feeds.PIT_STOPS)
    out = layout.processed_path("pit_stops")
    sinks.write_overwrite(processed_pit_stops(raw, data_source, now), out)
    return read_parquet(spark, out)


def ingest_lap_times(spark: SparkSession, layout: Layout, data_source: str,
                     now: _dt.datetime | None = None) -> DataFrame:
    """The largest feed. Files are split by Spark and written without a
    shuffle, so a driver holding a tenth of the laps costs nothing extra."""
    raw = read_feed(spark, layout.raw, feeds.LAP_TIMES)
    out = layout.processed_path("lap_times")
    sinks.write_overwrite(processed_lap_times(raw, data_source, now), out)
    return read_parquet(spark, out)


def ingest_checked_lap_times(spark: SparkSession, layout: Layout, data_source: str,
                             now: _dt.datetime | None = None) -> DataFrame:
    """Load lap files that may hold damaged lines. Good lines replace the
    processed lap times; damaged ones go whole, with the reason, to
    ``lap_times_damaged``, which is returned. Fails if any line is in
    neither or both."""
    lines = read_csv_checked(spark, layout.raw_path(feeds.LAP_TIMES.location), feeds.LAP_TIMES_SCHEMA)
    good, damaged = layout.processed_path("lap_times"), layout.processed_path("lap_times_damaged")
    laps = lines.where("reason IS NULL").drop("line", "reason")
    sinks.write_overwrite(processed_lap_times(laps, data_source, now), good)
    sinks.write_overwrite(lines.where("reason IS NOT NULL").select("line", "reason"), damaged)
    loaded, kept, delivered = read_parquet(spark, good).count(), read_parquet(spark, damaged).count(), lines.count()
    if loaded + kept != delivered:
        raise RuntimeError(f"{delivered} lines were delivered, but {loaded} loaded and {kept} set aside")
    return read_parquet(spark, damaged)


def ingest_qualifying(spark: SparkSession, layout: Layout, data_source: str,
                      now: _dt.datetime | None = None) -> DataFrame:
    raw = read_feed(spark, layout.raw, feeds.QUALIFYING)
    out = layout.processed_path("qualifying")
    sinks.write_overwrite(processed_qualifying(raw, data_source, now), out)
    return read_parquet(spark, out)


PROCESSED_DATASETS = (
    "circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
    "qualifying",
)


def ingest_all(spark: SparkSession, layout: Layout, data_source: str, file_date: str,
               now: _dt.datetime | None = None) -> DataFrame:
    """Load all eight racing feeds for one run; any failure propagates.

    Returns one row per processed dataset with the rows it holds after the
    run. The counts are one small aggregate per dataset, combined into one
    result rather than pulled to the driver.
    """
    load_all(spark, layout, data_source, file_date, now)
    return processed_row_counts(spark, layout)


def load_all(spark: SparkSession, layout: Layout, data_source: str, file_date: str,
             now: _dt.datetime | None = None) -> None:
    """Load all eight racing feeds without counting them."""
    ingest_circuits(spark, layout, data_source, file_date, now)
    ingest_races(spark, layout, data_source, file_date, now)
    ingest_constructors(spark, layout, data_source, file_date, now)
    ingest_drivers(spark, layout, data_source, file_date, now)
    load_results(spark, layout, data_source, None, now)
    ingest_pit_stops(spark, layout, data_source, now)
    ingest_lap_times(spark, layout, data_source, now)
    ingest_qualifying(spark, layout, data_source, now)


def processed_row_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    counts = None
    for name in PROCESSED_DATASETS:
        one = read_parquet(spark, layout.processed_path(name)).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def processed_from_layout(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    results = read_processed_results(spark, layout.processed_path("results"))
    return {"results": results, **processed_dimensions(spark, layout)}


def processed_dimensions(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {
        "races": read_processed_races(spark, layout.processed_path("races")),
        "circuits": read_parquet(spark, layout.processed_path("circuits")),
        "drivers": read_parquet(spark, layout.processed_path("drivers")),
        "constructors": read_parquet(spark, layout.processed_path("constructors")),
    }


def build_race_results(spark: SparkSession, layout: Layout,
                       now: _dt.datetime | None = None) -> DataFrame:
    """Write the presentation race results by season from the processed
    layer, replacing the earlier dataset."""
    p = processed_from_layout(spark, layout)
    out = layout.presentation_path("race_results")
    sinks.write_partitioned_overwrite(
        race_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"], now),
        out, ["race_year"],
    )
    return read_parquet(spark, out).select(*RACE_RESULTS_COLUMNS)


STANDINGS = {"driver_standings": driver_standings, "constructor_standings": constructor_standings}


def read_standings(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    stored = read_parquet(spark, layout.presentation_path(name))
    return stored.select("race_year", *[c for c in stored.columns if c != "race_year"])


def build_standings(spark: SparkSession, layout: Layout, mode: str = "errorifexists",
                    wins_order: str = "asc") -> dict[str, DataFrame]:
    """Write driver and constructor standings by season from the written race
    results. The default mode refuses to replace existing standings."""
    rr = read_parquet(spark, layout.presentation_path("race_results"))
    for name, standings in STANDINGS.items():
        sinks.write_mode(standings(rr, wins_order).hint("rebalance", "race_year"), layout.presentation_path(name),
                         mode, ["race_year"])
    return {name: read_standings(spark, layout, name) for name in STANDINGS}


def run_daily_results(spark: SparkSession, layout: Layout, data_source: str, file_date: str,
                      now: _dt.datetime | None = None) -> DataFrame:
    """Load one day's results delivery and bring the reports up to date.

    Only the delivery's races are replaced, and race results and standings
    are rebuilt only for the seasons of those races; stored results of other
    seasons are not opened. Returns the driver standings of these seasons
    with the points and rank held before the run; a row that stood on one
    side only has NULL on the other."""
    delivered = read_delivery(spark, layout.raw, feeds.RESULTS, file_date).select(F.col("raceId").alias("race_id"))
    races = read_processed_races(spark, layout.processed_path("races"))
    seasons = sorted(r[0] for r in races.join(delivered, "race_id", "left_semi").select(
        "race_year").distinct().collect())
    touched = F.col("race_year").isin(seasons)
    ensure_checkpoint_dir(spark)
    before = read_standings(spark, layout, "driver_standings").where(touched).checkpoint()

    load_results(spark, layout, data_source, [file_date], now)
    p = processed_dimensions(spark, layout)
    stored = layout.processed_path("results")
    for season in seasons:
        season_races = p["races"].where(F.col("race_year") == season)
        results = read_processed_results(spark, stored, _stored_race_folders(spark, season_races, stored))
        _replace_season(race_results(results, season_races, p["circuits"], p["drivers"], p["constructors"], now),
                        layout.presentation_path("race_results"), season)
        written = read_parquet(spark, layout.presentation_path("race_results")).where(F.col("race_year") == season)
        for name, standings in STANDINGS.items():
            _replace_season(standings(written), layout.presentation_path(name), season)

    after = read_standings(spark, layout, "driver_standings").where(touched)
    sides = after.unionByName(
        before.select("race_year", "driver_name", "driver_nationality", "team",
                      F.col("total_points").alias("points_before"), F.col("rank").alias("rank_before")),
        allowMissingColumns=True)
    return sides.groupBy("race_year", "driver_name", "driver_nationality", "team").agg(
        *[F.max(c).alias(c) for c in ("total_points", "wins", "rank", "points_before", "rank_before")])


def _replace_season(df: DataFrame, path: str, season: int) -> None:
    """Replace one season of a dataset stored by season, also with no rows."""
    sinks.write_overwrite(df.drop("race_year"), f"{path}/race_year={season}")


def rebuild_all_layers(spark: SparkSession, layout: Layout, databases: dict[str, str], data_source: str,
                       file_date: str, now: _dt.datetime | None = None) -> DataFrame:
    """Full reload: drop the layers' databases with everything they hold,
    create them again, load every feed, build the reports and register each
    dataset by name. ``databases`` names the databases of the layers
    'processed' and 'presentation'. Returns the rows of every table."""
    catalog.reset_database(spark, databases["processed"], layout.processed)
    catalog.reset_database(spark, databases["presentation"], layout.presentation)
    load_all(spark, layout, data_source, file_date, now)
    build_race_results(spark, layout, now)
    build_standings(spark, layout)
    stored = [("processed", n, layout.processed_path(n)) for n in PROCESSED_DATASETS]
    stored += [("presentation", n, layout.presentation_path(n)) for n in ("race_results", *STANDINGS)]
    partitions = {"races": ["race_year"], "results": ["race_id"], **{n: ["race_year"] for n in (
        "race_results", *STANDINGS)}}
    counts = None
    for layer, name, path in stored:
        table = f"{databases[layer]}.{name}"
        columns = ", ".join(f"`{c}` {t}" for c, t in read_parquet(spark, path).dtypes)
        catalog.register_file_table(spark, table, columns, path, "parquet", partitioned_by=partitions.get(name, ()))
        one = catalog.row_count_frame(spark.table(table), name).select(F.lit(layer).alias("layer"), "*")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# ---------------------------------------------------------------------------
# The same pipeline over raw feeds delivered as one Parquet table each
# ---------------------------------------------------------------------------

DEFAULT_SOURCE = "racing_feed"


def processed_from_tables(spark: SparkSession, tables_dir: str,
                          data_source: str = DEFAULT_SOURCE,
                          now: _dt.datetime | None = None,
                          seasons: Sequence[int] | None = None) -> dict[str, DataFrame]:
    """Processed-layer DataFrames computed lazily from raw Parquet feed
    tables (``<tables_dir>/<feed>.parquet``), without writing them.

    Results are what the incremental load leaves: per race, every row of its
    latest delivery. The dimensions come from no dated delivery here, so
    their ``file_date`` lineage column is empty text. With ``seasons`` only
    their races and results are read on; others are left out before any
    shuffle by race.
    """
    raw_results = read_raw_table(spark, tables_dir, "results")
    raw_races = read_raw_table(spark, tables_dir, "races")
    if seasons is not None:
        raw_races = raw_races.where(F.col("year").isin(list(seasons)))
        raw_results = raw_results.join(raw_races.select("raceId"), "raceId", "left_semi")
    return {
        "results": latest_delivery_rows(processed_results(raw_results, data_source, now)),
        "races": processed_races(raw_races, now),
        "circuits": processed_circuits(read_raw_table(spark, tables_dir, "circuits"), data_source, "", now),
        "drivers": processed_drivers(read_raw_table(spark, tables_dir, "drivers"), data_source, "", now),
        "constructors": processed_constructors(
            read_raw_table(spark, tables_dir, "constructors"), data_source, "", now),
    }


def race_results_from_tables(spark: SparkSession, tables_dir: str,
                             now: _dt.datetime | None = None,
                             seasons: Sequence[int] | None = None) -> DataFrame:
    """Race results of the given seasons, or of all."""
    p = processed_from_tables(spark, tables_dir, now=now, seasons=seasons)
    return race_results(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"], now)


# ---------------------------------------------------------------------------
# Raw feeds as catalog tables
# ---------------------------------------------------------------------------


def register_raw_feeds(spark: SparkSession, layout: Layout, database: str) -> DataFrame:
    """Create the raw database if absent and register each racing feed as an
    external table over its files, with the feed's declared columns; an
    existing registration is replaced and dropping one keeps the files.
    Dated feeds are partitioned by their delivery folders.

    Returns each table's row count from a full scan of the registered table.
    """
    catalog.create_database(spark, database)
    counts = None
    for feed in feeds.RACING_FEEDS:
        name = f"{database}.{feed.name}"
        path = f"{layout.raw}/{feed.location}"
        schema = f"{feed.schema}, file_date STRING" if feed.dated else feed.schema
        parts = ["file_date"] if feed.dated else []
        if feed.fmt == "csv":
            catalog.register_csv_table(spark, name, schema, path, feed.header, parts)
        else:
            catalog.register_json_table(spark, name, schema, path, feed.fmt == "json_multiline", parts)
        one = catalog.row_count_frame(spark.table(name), feed.name)
        counts = one if counts is None else counts.unionByName(one)
    return counts
