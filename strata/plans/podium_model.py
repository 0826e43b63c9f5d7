"""Chance that an entrant finishes in the top three, learned with Spark MLlib.

Inputs are known before the start: grid slot, qualifying position, number of
entrants, and how often the driver and the team reached the podium in races
on earlier dates. Races from the held-out year on never enter training.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import analytics
from strata.session import ensure_checkpoint_dir
from strata.sources.readers import read_raw_table

log = logging.getLogger(__name__)

HELD_OUT_FROM = 2025
FEATURES = ["start_slot", "front_rows", "qualified", "entrants", "driver_rate", "team_rate"]
# Podium rates start from this many entries at the average rate.
PRIOR_ENTRIES = 10.0
PRIOR_RATE = 0.15


@dataclass
class ScoredEntries:
    scores: DataFrame
    held_out_auc: float | None


def earlier_podium_rate(entries: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and race date, the share of podiums over its entries on
    earlier dates, drawn towards the average while there are few."""
    per_day = entries.groupBy(key, "date").agg(
        F.sum("podium").alias("day_podiums"), F.count(F.lit(1)).cast("double").alias("day_entries"))
    total = analytics.running_sum(per_day, [key], ["date"], "day_podiums", F.year("date"), "podiums")
    total = analytics.running_sum(total, [key], ["date"], "day_entries", F.year("date"), "starts")
    podiums, starts = F.col("podiums") - F.col("day_podiums"), F.col("starts") - F.col("day_entries")
    rate = (podiums + PRIOR_ENTRIES * PRIOR_RATE) / (starts + PRIOR_ENTRIES)
    return total.select(key, "date", rate.alias(name))


def entry_features(clean: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per result of a known race, with its label and features."""
    entries = clean.select("resultId", "raceId", "driverId", "constructorId", "grid", "position").join(
        races.select("raceId", "year", "date"), "raceId"
    ).withColumn("podium", F.coalesce(F.col("position").between(1, 3), F.lit(False)).cast("double"))
    field = entries.groupBy("raceId").agg(F.count(F.lit(1)).cast("double").alias("entrants"))
    slots = qualifying.groupBy("raceId", "driverId").agg(F.min("position").alias("qualifying_position"))
    joined = (
        entries.join(field, "raceId")
        .join(slots, ["raceId", "driverId"], "left")
        .join(earlier_podium_rate(entries, "driverId", "driver_rate"), ["driverId", "date"], "left")
        .join(earlier_podium_rate(entries, "constructorId", "team_rate"), ["constructorId", "date"], "left")
    )
    # A start from the pit lane (grid 0) is behind the whole field.
    slot = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.col("entrants") + 1)
    return joined.select(
        "resultId", F.col("podium").alias("label"), (F.col("year") >= HELD_OUT_FROM).alias("held_out"),
        F.log1p(slot).alias("start_slot"),
        (slot <= 4).cast("double").alias("front_rows"),
        F.log1p(F.coalesce(F.col("qualifying_position").cast("double"), slot)).alias("qualified"),
        "entrants",
        *(F.coalesce(c, F.lit(PRIOR_RATE)).alias(c) for c in ("driver_rate", "team_rate")),
    )


def score_entries(clean: DataFrame, races: DataFrame, qualifying: DataFrame) -> ScoredEntries:
    """Fit on races before the held-out year, score every entry and measure
    the ROC area on held-out entries. Without any earlier race, each entrant
    has an equal chance of one of the three places."""
    ensure_checkpoint_dir(clean.sparkSession)
    features = entry_features(clean, races, qualifying).checkpoint()
    training = features.where(~F.col("held_out"))
    if training.isEmpty():
        equal = F.least(F.lit(1.0), F.lit(3.0) / F.col("entrants"))
        return ScoredEntries(features.select(
            F.col("resultId").alias("result_id"), equal.alias("podium_probability"), "held_out"), None)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]).fit(training)
    scored = model.transform(features).select(
        F.col("resultId").alias("result_id"), vector_to_array("probability")[1].alias("podium_probability"),
        "held_out", "label")
    held = scored.where("held_out")
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="podium_probability").evaluate(held)
    log.info("held-out ROC area of the podium model: %s", auc)
    return ScoredEntries(scored.drop("label"), auc)


def podium_chance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_entries(
        analytics.latest_results(read_raw_table(spark, tables_dir, "results")),
        read_raw_table(spark, tables_dir, "races"), read_raw_table(spark, tables_dir, "qualifying")).scores
