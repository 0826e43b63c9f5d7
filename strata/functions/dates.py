"""Dates, times and audit stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def combine_date_time(date_col, time_col) -> Column:
    """A DATE and an ``HH:MM:SS`` text read together as one timestamp in the
    session time zone; NULL when the time is NULL or not a valid time."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    text = F.concat(d.cast("string"), F.lit(" "), t)
    valid = t.rlike(r"^\d{2}:\d{2}:\d{2}$")
    return F.when(valid, F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)))


def parse_iso_date(col) -> Column:
    """Text as a DATE when it is a valid ``YYYY-MM-DD``, else NULL; never
    raises."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, DATE_FORMAT)
    )


def run_timestamp(now: _dt.datetime | None = None) -> Column:
    """The query's start time, one value for every row; a fixed ``now``
    makes outputs reproducible."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")


def add_audit_timestamp(df: DataFrame, name: str = "ingestion_date",
                        now: _dt.datetime | None = None) -> DataFrame:
    return df.withColumn(name, run_timestamp(now))


def delivery_midnight(file_date_col) -> Column:
    """Midnight of a ``YYYY-MM-DD`` delivery date in the session time zone."""
    c = F.col(file_date_col) if isinstance(file_date_col, str) else file_date_col
    return F.to_timestamp(c, DATE_FORMAT)
