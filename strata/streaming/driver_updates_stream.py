"""Driver master changes applied as a stream of upserts.

For each driver the row with the latest delivery date wins, so a late row
from an older delivery never overwrites a newer one, and exact repeats are
harmless. The running result is a streaming aggregate (``max_by`` over the
delivery date) kept in the checkpointed state store; each micro-batch's
changed drivers are written to an upsert log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.layout import Layout
from strata.sources import feeds
from strata.streaming import upsert_log

COLUMNS = ["driverId", "dob", "forename", "surname", "file_date"]
CHECKPOINT = "driver_updates_merge"


def update_stream(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(f"{feeds.DRIVER_UPDATES_SCHEMA}, file_date STRING")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(f"{layout.raw}/{feeds.DRIVER_UPDATES.location}")


def latest_per_driver(updates: DataFrame) -> DataFrame:
    """Per driver, the values of its row with the latest delivery date."""
    best = updates.groupBy("driverId").agg(
        F.max_by(F.struct("file_date", "dob", F.col("name.forename").alias("forename"),
                          F.col("name.surname").alias("surname")), "file_date").alias("r")
    )
    return best.select("driverId", "r.dob", "r.forename", "r.surname", "r.file_date")


def start_driver_merge(spark: SparkSession, layout: Layout,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    out = layout.processed_path("drivers_current")
    return (
        latest_per_driver(update_stream(spark, layout, max_files_per_trigger)).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: upsert_log.write_batch(df, batch_id, out))
        .option("checkpointLocation", layout.checkpoint_path(CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )


def current_drivers(spark: SparkSession, layout: Layout) -> DataFrame:
    return upsert_log.read_latest(spark, layout.processed_path("drivers_current"), ["driverId"], COLUMNS)
