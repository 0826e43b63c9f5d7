"""Which customer records belong to one person, when ids don't tell.

Records that share a name, first or last, are compared in names, age, state
and country. How much each agreement or difference weighs is learned from
the compared pairs themselves by expectation-maximisation: no labels are
needed. Pairs that are likely matches are linked, and linked records are one
person.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components

_EVIDENCE = ["names", "age", "state", "country"]


def _compared_pairs(records: DataFrame, largest_block: int) -> DataFrame:
    """Pairs (a, b) of records that share a name, each once.

    A name that more than ``largest_block`` records bear is split by the first letter of the other name and by age, in overlapping
    steps of two years, so that records a year apart still meet. No record is skipped. A pair that meets in several places is
    kept in one of them, which each place can tell by itself: pairs are far more than records and are never shuffled."""
    person = F.struct("record_id", "first", "last", "age", "state", "country").alias("person")
    names = F.explode(F.array(F.struct(F.col("first").alias("name"), F.col("last").alias("other")),
                              F.struct(F.col("last").alias("name"), F.col("first").alias("other"))))
    placed = records.select(person, names.alias("n")).select("person", "n.*").where("name <> ''").distinct()
    frequent = placed.groupBy("name").agg(F.count(F.lit(1)).alias("bearers")).where(F.col("bearers") > largest_block)
    age = F.col("person.age")
    low, high = F.floor(age / 2), F.floor((age + 1) / 2)
    narrow = F.transform(F.array_distinct(F.array(low, high)),
                         lambda step: F.struct(F.coalesce(F.substring("other", 1, 1), F.lit("")).alias("initial"), F.coalesce(step, F.lit(-1)).alias("step")))
    whole = F.array(F.struct(F.lit("").alias("initial"), F.lit(None).cast("bigint").alias("step")))
    keyed = (placed.join(frequent, "name", "left")
             .join(frequent.select(F.col("name").alias("other"), F.lit(True).alias("other_split")), "other", "left")
             .select("name", "other", "person", "other_split", low.alias("low"), high.alias("high"),
                     F.explode(F.when(F.col("bearers").isNull(), whole).otherwise(narrow)).alias("block")))
    a, b = keyed.alias("a"), keyed.alias("b")
    met = a.join(b, (F.col("a.name") == F.col("b.name")) & F.col("a.block.initial").eqNullSafe(F.col("b.block.initial"))
                 & F.col("a.block.step").eqNullSafe(F.col("b.block.step")) & (F.col("a.person.record_id") < F.col("b.person.record_id")))
    first_step = F.col("a.block.step").isNull() | (F.col("a.block.step") == F.coalesce(F.greatest("a.low", "b.low"), F.lit(-1)))
    close = F.coalesce((F.col("a.low") <= F.col("b.high")) & (F.col("b.low") <= F.col("a.high")), F.col("a.low").isNull() & F.col("b.low").isNull())
    earlier_name = ((F.col("a.other") == F.col("b.other")) & (F.col("a.other") != "") & (F.col("a.other") < F.col("a.name"))
                    & (close | F.col("a.other_split").isNull()))
    return met.where(first_step & ~F.coalesce(earlier_name, F.lit(False))).select(
        F.col("a.person").alias("a"), F.col("b.person").alias("b"),
        F.col("a.person.record_id").alias("a_id"), F.col("b.person.record_id").alias("b_id"))


def _likeness(x: Column, y: Column) -> Column:
    """2 for equal names, 1 for one letter more, less or other, 0 for others."""
    return F.when(x == y, 2).when(F.levenshtein(x, y) <= 1, 1).when(x.isNull() & y.isNull(), 1).otherwise(0)


def _evidence(pairs: DataFrame) -> DataFrame:
    """How each pair compares, as a small whole number for each kind of evidence."""
    def both(field: str) -> tuple[Column, Column]:
        return F.col(f"a.{field}"), F.col(f"b.{field}")

    (first_a, first_b), (last_a, last_b), (age_a, age_b) = both("first"), both("last"), both("age")
    names = F.greatest(_likeness(first_a, first_b) + _likeness(last_a, last_b), _likeness(first_a, last_b) + _likeness(last_a, first_b))
    same = {field: F.coalesce((both(field)[0] == both(field)[1]).cast("int"), F.lit(2)) for field in ("state", "country")}
    return pairs.select("a_id", "b_id", names.alias("names"), F.coalesce(F.least(F.abs(age_a - age_b), F.lit(2)), F.lit(3)).alias("age"),
                        *(column.alias(field) for field, column in same.items()))


def match_chances(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that pairs of each pattern are matches, given how often each pattern of evidence occurs.

    Matches and other pairs each have their own frequencies of every outcome; both are fitted in turn with the chances."""
    chance = np.where(patterns[:, 0] >= 3, 0.9, 0.05)
    for _ in range(rounds):
        odds = np.log((chance @ counts + 1) / ((1 - chance) @ counts + 1))
        for column in patterns.T:
            matches = np.bincount(column, chance * counts) + 0.1
            others = np.bincount(column, (1 - chance) * counts) + 0.1
            odds = odds + np.log(matches / matches.sum())[column] - np.log(others / others.sum())[column]
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return chance


def same_persons(records: DataFrame, least_chance: float = 0.9, largest_block: int = 500) -> DataFrame:
    """(record_id, person_id) of every row of ``records`` (record_id, first_name, last_name, age, state, country).

    Case and surrounding space don't count. Only the number of pairs of each pattern, a few dozen, comes to the driver."""
    spark = records.sparkSession
    clean = records.select("record_id", "age", *(F.lower(F.trim(name)).alias(short) for name, short in (
        ("first_name", "first"), ("last_name", "last"), ("state", "state"), ("country", "country"))))
    compared = _evidence(_compared_pairs(clean, largest_block)).persist()
    found = [tuple(row) for row in compared.groupBy(*_EVIDENCE).count().collect()]
    if not found:
        return records.select("record_id", F.col("record_id").alias("person_id"))
    table = np.array(found)
    likely = match_chances(table[:, :-1], table[:, -1]) >= least_chance
    matching = spark.createDataFrame([row[:-1] for row, match in zip(found, likely) if match], ", ".join(f"{e} int" for e in _EVIDENCE))
    links = compared.join(F.broadcast(matching), _EVIDENCE, "left_semi").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    persons = connected_components(links).select(F.col("id").alias("record_id"), "component")
    compared.unpersist()
    return records.select("record_id").join(persons, "record_id", "left").select(
        "record_id", F.coalesce("component", "record_id").alias("person_id"))


def link_quality(found: DataFrame, truth: DataFrame) -> tuple[float, float]:
    """Precision and recall of ``found`` (record_id, person_id) against ``truth`` (record_id, true_id), over pairs of records.

    Pairs are counted from group sizes, without making them."""
    def pairs(*keys: str) -> int:
        n = F.col("count")
        return found.join(truth, "record_id").groupBy(*keys).count().agg(F.sum(n * (n - 1) / 2)).first()[0] or 0

    right = pairs("person_id", "true_id")
    return right / max(1, pairs("person_id")), right / max(1, pairs("true_id"))
