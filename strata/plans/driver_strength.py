"""Driver ratings from whole finishing orders.

Each race is read as a sequence of choices: of the drivers not yet placed,
one comes next, with a chance in proportion to strength. The ratings are the
strengths under which all races together are most likely, with a prior that
draws every driver towards 1. Each race is one ordered group whose sums from
the back and from the front replace pairs of drivers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import analytics
from strata.session import ensure_checkpoint_dir
from strata.sources.readers import read_raw_table


def finishing_orders(clean: DataFrame) -> DataFrame:
    """One row per race and driver: raceId, driverId, place (unique within a race) and whether the driver came last."""
    firsts = clean.groupBy("raceId", "driverId").agg(F.min(F.struct("positionOrder", "resultId")).alias("place"))
    behind = F.lead("driverId").over(Window.partitionBy("raceId").orderBy("place"))
    return firsts.withColumn("last", behind.isNull())


def _improve(orders: DataFrame, drivers: DataFrame, given: str, better: str) -> tuple[DataFrame, float]:
    """Adds to ``drivers`` the column ``better``: strengths at least as likely as those in ``given``, whose log-likelihood (with
    the prior) is returned too.

    With t the strength of a driver and all behind, a driver's new strength is one more than the times it beat somebody, over
    one more than the sum of 1 / t over the places at which it was still to be chosen."""
    race = Window.partitionBy("raceId")
    rated = orders.join(drivers.select("driverId", F.col(given).alias("s")), "driverId")
    rated = rated.withColumn("t", F.sum("s").over(race.orderBy(F.desc("place"))))
    # Whoever comes last was the only one left, which says nothing.
    rated = rated.withColumn("waited", F.sum(F.when(F.col("last"), 0.0).otherwise(1 / F.col("t"))).over(race.orderBy("place")))
    sums = rated.groupBy("driverId").agg(F.sum("waited").alias("waited"),
                                         F.sum(F.when(F.col("last"), 0.0).otherwise(F.ln(F.col("s") / F.col("t")))).alias("fit"))
    new = (drivers.join(sums, "driverId").withColumn(better, (F.col("beaten") + 1) / (F.col("waited") + 1)).checkpoint())
    mean, likelihood = new.agg(F.avg(better), F.sum(F.col("fit") + F.ln(given) - F.col(given))).first()
    # The most likely strengths have a mean of 1, and scaling to it never makes them less likely.
    return new.withColumn(better, F.col(better) / F.lit(mean)).drop("waited", "fit"), likelihood


def _beyond(drivers: DataFrame, start: str, first: str, second: str, name: str) -> DataFrame:
    """Follows two steps, from ``start`` over ``first`` to ``second``, as far as their change suggests, and adds the result."""
    step = F.ln(first) - F.ln(start)
    bend = F.ln(second) - F.ln(first) - step
    steps, bends = drivers.agg(F.sum(step * step), F.sum(bend * bend)).first()
    length = max(1.0, math.sqrt(steps / bends)) if bends else 1.0
    return drivers.withColumn(name, F.exp(F.ln(start) + 2 * length * step + length * length * bend))


def driver_strength(clean: DataFrame, tolerance: float = 1e-4, most_rounds: int = 500) -> DataFrame:
    """(driver_id, strength, races) of every driver with a clean result.

    Ends once a step changes no strength by more than ``tolerance`` of it. Each round takes two steps and then one further along
    their direction, which is kept only if the races become more likely by it, so the likelihood never falls. Strengths stay in
    tables; a round returns a few sums. A race is ordered by one task; a driver's races need not be."""
    ensure_checkpoint_dir(clean.sparkSession)
    orders = finishing_orders(clean).checkpoint()
    drivers = orders.groupBy("driverId").agg(F.count(F.lit(1)).alias("races"), F.count_if(~F.col("last")).alias("beaten"))
    if orders.isEmpty():
        return drivers.select(F.col("driverId").alias("driver_id"), F.lit(1.0).alias("strength"), "races")
    now, _ = _improve(orders, drivers.withColumn("a", F.lit(1.0)), "a", "b")
    for _ in range(most_rounds):
        if now.agg(F.max(F.abs(F.col("b") / F.col("a") - 1))).first()[0] <= tolerance:
            return now.select(F.col("driverId").alias("driver_id"), F.col("b").alias("strength"), "races")
        now, reached = _improve(orders, now, "b", "c")
        further, likelihood = _improve(orders, _beyond(now, "a", "b", "c", "d"), "d", "e")
        if likelihood >= reached:
            now = further.select("driverId", "races", "beaten", F.col("d").alias("a"), F.col("e").alias("b"))
        else:
            plain = now.select("driverId", "races", "beaten", F.col("c").alias("a"))
            now, _ = _improve(orders, plain, "a", "b")
    raise RuntimeError(f"driver strengths did not settle in {most_rounds} rounds")


def driver_strength_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return driver_strength(analytics.latest_results(read_raw_table(spark, tables_dir, "results")))
