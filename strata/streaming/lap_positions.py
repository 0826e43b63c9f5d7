"""Live running order from streamed lap rows.

State is kept per car (race, driver): its distinct laps with their time, and
the latest lap with its position. A re-sent lap is an exact copy and counts
once. Each car's state is bounded by its laps in one race, whatever share of
all laps its driver holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.layout import Layout
from strata.sources import feeds
from strata.streaming import upsert_log

COLUMNS = ["race_id", "driver_id", "last_lap", "position", "elapsed_ms"]
CHECKPOINT = "lap_positions"


def running_order(laps: DataFrame) -> DataFrame:
    """Per car: the latest lap, the position there and the time over all laps."""
    cars = laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max(F.struct("lap", "position")).alias("latest"),
        F.collect_set(F.struct("lap", "milliseconds")).alias("laps"),
    )
    elapsed = F.aggregate("laps", F.lit(0).cast("bigint"), lambda total, lap: total + lap["milliseconds"])
    return cars.select("race_id", "driver_id", F.col("latest.lap").alias("last_lap"), "latest.position",
                       elapsed.alias("elapsed_ms"))


def lap_stream(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(feeds.LAP_TIMES_SCHEMA).option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(f"{layout.raw}/{feeds.LAP_TIMES.location}")


def start_lap_positions(spark: SparkSession, layout: Layout,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    out = layout.presentation_path("live_positions")
    positions = running_order(lap_stream(spark, layout, max_files_per_trigger))
    return (
        positions.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: upsert_log.write_batch(df, batch_id, out))
        .option("checkpointLocation", layout.checkpoint_path(CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )


def live_positions(spark: SparkSession, layout: Layout) -> DataFrame:
    return upsert_log.read_latest(spark, layout.presentation_path("live_positions"),
                                  ["race_id", "driver_id"], COLUMNS)
