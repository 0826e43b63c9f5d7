"""Laps at which a car's pace shifted.

Each car's race is split into stretches of steady pace. The split is the best
of all: it has the smallest squared deviation from the stretches' mean times,
with a penalty for every stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import analytics
from strata.sources.readers import read_raw_table

#: Cars that are split together, which bounds the memory of a task.
_CARS_AT_ONCE = 500


def best_splits(times: np.ndarray, counts: np.ndarray, penalty: int, least: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splits many cars' laps into the stretches with the smallest squared deviation plus ``penalty`` a stretch.

    ``times`` holds whole numbers, one car after the other, ``counts`` (at least 1, in descending order) says how many each car
    has. Returns each stretch's car, number from 1 and length, in the order of the numbers.

    Of equally good splits that with the fewest stretches wins, then the one whose first differing stretch is shorter. Costs are
    kept as a whole number and a fraction, so that equal ones are known as such."""
    cars, last = len(counts), int(counts.max(initial=0))
    # Cars end in the same column, so those that have a lap at a column come first.
    car = np.repeat(np.arange(cars), counts)
    place = np.arange(len(times)) - np.repeat(np.cumsum(counts), counts) + last
    middle = (np.bincount(car, times, cars) / counts).astype(np.int64)
    sums = np.zeros((cars, last + 1), np.int64)
    sums[car, place + 1] = times - middle[car]
    np.cumsum(sums, axis=1, out=sums)
    whole, part = np.zeros((cars, last + 1), np.int64), np.zeros((cars, last + 1))
    stretches, length = np.zeros((cars, last + 1), np.int64), np.zeros((cars, last + 1), np.int64)
    for start in range(last - 1, -1, -1):
        some = slice(0, int(np.searchsorted(-counts, start - last, "right")))
        ends = np.append(np.arange(start + least, last - least + 1), last)
        size = ends - start
        squares, over = np.divmod((sums[some, ends] - sums[some, start, None]) ** 2, size)
        cost = whole[some, ends] + penalty - squares
        total = (cost - cost.min(axis=1, keepdims=True)) + (part[some, ends] - over / size)
        equal = total - total.min(axis=1, keepdims=True) < 1e-9
        best = np.where(equal, stretches[some, ends] * (last + 1) + size, np.iinfo(np.int64).max).argmin(axis=1)
        row = np.arange(len(best))
        whole[some, start], part[some, start] = cost[row, best], part[row, ends[best]] - over[row, best] / size[best]
        stretches[some, start], length[some, start] = stretches[row, ends[best]] + 1, size[best]
    found, open_cars, at = [], np.arange(cars), last - counts
    while len(open_cars):
        size = length[open_cars, at]
        found.append((open_cars, np.full(len(size), len(found) + 1), size))
        at = at + size
        open_cars, at = open_cars[at < last], at[at < last]
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def best_split(times: np.ndarray, penalty: int, least: int = 3) -> list[int]:
    """Lengths of the best stretches of one car; see :func:`best_splits`."""
    return best_splits(times, np.array([len(times)] if len(times) else [], np.int64), penalty, least)[2].tolist()


def pace_breaks(lap_times: DataFrame, pit_stops: DataFrame, penalty: int = 5_000_000) -> DataFrame:
    """One row per stretch of steady pace of each car in each race. First laps and laps with a pit stop are left out.

    A car's laps in a race are one row, which holds a bounded number of laps; many cars are split together."""
    laps = analytics.distinct_laps(lap_times.select("raceId", "driverId", "lap", "milliseconds")).where("lap <> 1").join(
        pit_stops.select("raceId", "driverId", "lap"), ["raceId", "driverId", "lap"], "left_anti")
    cars = laps.where("raceId IS NOT NULL AND driverId IS NOT NULL").groupBy("raceId", "driverId").agg(
        F.array_sort(F.collect_list(F.struct("lap", F.col("milliseconds").cast("long").alias("milliseconds")))).alias("laps"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-pa.compute.list_value_length(batch.column("laps")).to_numpy(), kind="stable")
            for begin in range(0, len(order), _CARS_AT_ONCE):
                some = batch.take(pa.array(order[begin:begin + _CARS_AT_ONCE]))
                counts = pa.compute.list_value_length(some.column("laps")).to_numpy().astype(np.int64)
                lap, times = (column.to_numpy(zero_copy_only=False) for column in some.column("laps").flatten().flatten())
                car, stretch, size = best_splits(times, counts, penalty)
                # Where each stretch starts: after the car's earlier ones, which come before it once sorted by car.
                by_car = np.argsort(car, kind="stable")
                car, stretch, size = car[by_car], stretch[by_car], size[by_car]
                start = np.cumsum(size) - size
                yield pa.RecordBatch.from_arrays(
                    [some.column("raceId").take(pa.array(car)), some.column("driverId").take(pa.array(car)),
                     pa.array(stretch.astype(np.int32)), pa.array(lap[start]), pa.array(lap[start + size - 1]), pa.array(size),
                     pa.array(np.add.reduceat(times, start) / size)],
                    ["race_id", "driver_id", "stretch", "first_lap", "last_lap", "lap_count", "mean_lap_ms"])

    return cars.select(F.col("raceId").cast("long").alias("raceId"), F.col("driverId").cast("long").alias("driverId"), "laps").mapInArrow(
        split, "race_id BIGINT, driver_id BIGINT, stretch INT, first_lap INT, last_lap INT, lap_count BIGINT, mean_lap_ms DOUBLE")


def pace_breaks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pace_breaks(read_raw_table(spark, tables_dir, "lap_times"), read_raw_table(spark, tables_dir, "pit_stops"))
