"""Sessions per user from a stream of events, complete whatever the order in which events arrive.

A session is a longest run of one user's events in which each comes at most
``gap`` after the one before. Each micro-batch moves a mark: the latest time
seen less the allowed lateness. Only what the mark has not passed stays in the
running state: events since the mark, and per user the session that may still
grow. Sessions that ended more than the gap before the mark are final and
leave it. Events that arrive behind the mark go to a table of their own;
:func:`all_sessions` works them in.

Tables under the root folder, each with one partition per batch: ``state``,
``sessions``, ``counted`` (which events are in the state no more), ``late``
and ``rejected`` (events without time or user). A batch that is run again after
a crash replaces what its first attempt wrote, so none is lost or counted twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_PIECE = ["user_id", "session_start", "session_end", "event_count"]
_SESSIONS = "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, event_count BIGINT"
_COUNTED = "user_id BIGINT, ts TIMESTAMP_NTZ, row_digest STRING"
_STATE = f"kind STRING, {_SESSIONS}, row_digest STRING"


def _later(time: Column, by: _dt.timedelta) -> Column:
    return time + F.lit(by)


def _joined(pieces: DataFrame, gap: _dt.timedelta, *keys: str) -> DataFrame:
    """Pieces of sessions joined where they overlap or lie at most the gap apart, within equal ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("session_start") <= _later(reached, gap), 0).otherwise(1)
    numbered = pieces.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(in_order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"))


def join_pieces(pieces: DataFrame, gap: _dt.timedelta) -> DataFrame:
    """Sessions (user_id, session_start, session_end, event_count) from pieces with the same columns; an event is a piece that
    starts when it ends.

    Pieces are joined within each user's days first. So a user with very many events is spread over tasks, and only a few pieces a
    day meet in the second step."""
    by_day = _joined(pieces.withColumn("_day", F.to_date("session_start")), gap, "user_id", "_day")
    return _joined(by_day.select(*_PIECE), gap, "user_id").select(*_PIECE)


def _as_pieces(events: DataFrame) -> DataFrame:
    return events.select("user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"),
                         F.lit(1).cast("bigint").alias("event_count"))


def _read(spark: SparkSession, root: str, table: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """One batch of a table, or all of it."""
    return spark.read.schema(schema).parquet(f"{root}/{table}" + ("" if batch_id is None else f"/batch={batch_id}"))


def apply_events(batch: DataFrame, batch_id: int, root: str, gap: _dt.timedelta, lateness: _dt.timedelta) -> None:
    """Adds one micro-batch of events (ts, user_id and any other columns)."""
    spark = batch.sparkSession

    def write(rows: DataFrame, table: str) -> None:
        rows.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")

    events = batch.withColumn("ts", F.col("ts").cast("timestamp_ntz")).withColumn(
        "row_digest", F.sha2(F.to_json(F.struct(*batch.columns)), 256)).persist()
    usable = F.col("ts").isNotNull() & F.col("user_id").isNotNull()
    state = _read(spark, root, "state", _STATE, batch_id - 1) if batch_id else spark.createDataFrame([], _STATE)
    before = state.where("kind = 'latest'").agg(F.max("session_end")).first()[0]
    latest = max((t for t in (before, events.where(usable).agg(F.max("ts")).first()[0]) if t), default=None)
    on_time = F.col("ts") >= F.lit(before - lateness) if before else F.lit(True)

    recent = state.where("kind = 'event'").select("user_id", F.col("session_start").alias("ts"), "row_digest")
    new = events.where(usable & on_time).select("user_id", "ts", "row_digest").distinct()
    current = recent.union(new).distinct()
    passed = F.col("ts") < F.lit(latest - lateness) if latest else F.lit(False)
    counted = current.where(passed)
    pieces = join_pieces(state.where("kind = 'piece'").select(*_PIECE).union(_as_pieces(counted)), gap).persist()
    final = _later(F.col("session_end"), gap) < F.lit(latest - lateness) if latest else F.lit(False)

    write(events.where(~usable).drop("row_digest"), "rejected")
    write(events.where(usable & ~on_time), "late")
    write(counted, "counted")
    write(pieces.where(final), "sessions")
    kept = pieces.where(~final).select(F.lit("piece").alias("kind"), *_PIECE, F.lit(None).cast("string").alias("row_digest"))
    since = current.where(~passed).select(
        F.lit("event").alias("kind"), "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"),
        F.lit(1).cast("bigint").alias("event_count"), "row_digest")
    mark = spark.createDataFrame([("latest", None, None, latest, None, None)], _STATE)
    write(kept.union(since).union(mark), "state")
    pieces.unpersist()
    events.unpersist()


def start_session_loader(events: DataFrame, root: str, checkpoint: str, gap: _dt.timedelta = _dt.timedelta(hours=6),
                         lateness: _dt.timedelta = _dt.timedelta(days=1), available_now: bool = True) -> StreamingQuery:
    """Starts the load of a stream of events; with ``available_now`` it stops once all that are present are loaded."""
    writer = events.writeStream.foreachBatch(
        lambda batch, batch_id: apply_events(batch, batch_id, root, gap, lateness)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def all_sessions(spark: SparkSession, root: str, gap: _dt.timedelta = _dt.timedelta(hours=6)) -> DataFrame:
    """All sessions so far: the final ones, those still open, and the late events worked in.

    A late event that repeats one already counted changes nothing; others extend sessions, join two of them, or stand alone."""
    last = spark.read.parquet(f"{root}/state").agg(F.max("batch")).first()[0]
    state = _read(spark, root, "state", _STATE, last).where("kind <> 'latest'")
    late = _read(spark, root, "late", _COUNTED).select("user_id", "ts", "row_digest").distinct()
    missed = late.join(_read(spark, root, "counted", _COUNTED), ["user_id", "ts", "row_digest"], "left_anti")
    done = _read(spark, root, "sessions", _SESSIONS).select(*_PIECE)
    return join_pieces(done.union(state.select(*_PIECE)).union(_as_pieces(missed)), gap)
