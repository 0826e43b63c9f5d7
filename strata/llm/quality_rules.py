"""Quality rules learned from labelled documents, as readable threshold conditions.

Statistics of each text are computed by SQL expressions alone. From the labelled rows
a decision list is learned by sequential covering: a rule grows by the threshold that
separates the bad documents it still covers best, is pruned on rows held back for that,
and the documents it catches are set aside before the next rule grows. The list becomes one
ordered ``CASE WHEN`` expression. Learning reads only counts per feature and quantile
bin, so what reaches the driver has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Features that rules may use, as SQL over the statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
}


def _count_of(column: str, characters: str) -> Column:
    return (F.length(column) - F.length(F.translate(column, characters, ""))).cast("long")


def text_statistics(docs: DataFrame, window: int = 8, carried: Sequence[str] = ()) -> DataFrame:
    """Counts per row of ``docs`` (doc_id, text), over whole texts; a null text counts as empty.

    n_words (runs without white space), word_chars (characters in them), n_symbols,
    n_capitals, n_exclamations, n_dup_lines (non-blank lines equal to an earlier line) and
    n_repeat_words (words inside any run of ``window`` words that occurs twice or
    more in the text, the first occurrence included). The columns named in ``carried`` come along."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carried, F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.select(
        "doc_id", *carried,
        F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        _count_of("text", SYMBOLS).alias("n_symbols"),
        _count_of("text", CAPITALS).alias("n_capitals"),
        _count_of("text", "!").alias("n_exclamations"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
        F.split(F.btrim("text", F.lit(WHITE_SPACE)), r"[ \t-\r]+").alias("words"))
    n_words = F.when(F.col("word_chars") == 0, 0).otherwise(F.size("words")).cast("long")
    counts = ["doc_id", *carried, "word_chars", "n_symbols", "n_capitals", "n_exclamations"]
    hashed = counted.select(
        *counts, n_words.alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    counts += ["n_words", "n_dup_lines"]
    runs = hashed.select(
        *counts,
        F.when(F.col("n_words") > window, F.transform(
            F.sequence(F.lit(1), F.size("codes") - (window - 1)),
            lambda i: F.xxhash64(F.slice("codes", i, window)))).alias("runs"))
    ordered = runs.select(*counts, F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda code, i: F.struct(code.alias("code"), i.alias("at"))))).alias("ordered"))
    again = ordered.select(*counts, F.sort_array(F.transform(F.filter(
        "ordered", lambda run, i: F.coalesce(run["code"] == F.get("ordered", i - 1)["code"], F.lit(False))
        | F.coalesce(run["code"] == F.get("ordered", i + 1)["code"], F.lit(False))), lambda run: run["at"])).alias("again"))
    covered = F.aggregate(
        "again", F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(window), at - seen["last"])).alias("words"),
                                  at.alias("last")),
        lambda seen: seen["words"])
    return again.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.above else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def rule_sql(rule: Rule) -> str:
    return " AND ".join(f"({c.sql()})" for c in rule) or "true"


def _counts(rows: DataFrame, where: str) -> tuple[int, int]:
    """Bad and good rows that meet a condition."""
    found = rows.where(where).agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    return found[0], found[1]


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` are at most ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))


def _best_condition(rows: DataFrame, where: str, edges: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest gain in information about bad rows, among the rows that meet ``where``."""
    bins = [F.struct(F.lit(name).alias("feature"), _bin(F.expr(FEATURES[name]), cuts).alias("bin"))
            for name, cuts in edges.items()]
    table = (rows.where(where).select("bad", F.explode(F.array(*bins)).alias("at"))
             .groupBy("at.feature", "at.bin").agg(F.count_if("bad").alias("bad"), F.count("*").alias("all")).collect())
    counts = {(r["feature"], r["bin"]): (r["bad"], r["all"]) for r in table}
    best, best_gain = None, 0.0
    for name, cuts in edges.items():
        column = [counts.get((name, k), (0, 0)) for k in range(len(cuts) + 1)]
        bad, total = sum(b for b, _ in column), sum(n for _, n in column)
        if not bad or bad == total:
            continue
        for k, cut in enumerate(cuts, 1):
            low = sum(b for b, _ in column[:k]), sum(n for _, n in column[:k])
            for above, (b, n) in ((False, low), (True, (bad - low[0], total - low[1]))):
                gain = b * (math.log2(b / n) - math.log2(bad / total)) if b else 0.0
                if gain > best_gain + 1e-9:
                    best, best_gain = Condition(name, above, cut), gain
    return best


def learn_rules(statistics: DataFrame, labels: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                precision: float = 0.95, least_caught: int = 4, bins: int = 64) -> list[Rule]:
    """An ordered list of rules that catch documents labelled ``quality`` 0.

    A rule is kept if at least ``precision`` of the rows that it catches are bad, and at
    least ``least_caught`` of them. Thresholds are taken between ``bins`` quantiles of
    each feature over the labelled rows. Rows without a label of 0 or 1 take no part; with
    no bad or no good row the list is empty."""
    ensure_checkpoint_dir(statistics.sparkSession)
    marks = (labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg((F.min("quality") == 0).alias("bad")))
    rows = (statistics.join(marks, "doc_id")
            .withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).checkpoint())
    shares = [k / bins for k in range(1, bins)]
    cuts = rows.groupBy("bad").agg(*(F.percentile_approx(F.expr(sql), shares, 1000).alias(name)
                                     for name, sql in FEATURES.items())).collect()
    if len(cuts) < 2:
        return []
    edges = {}
    for name in FEATURES:
        values = sorted({float(v) for row in cuts for v in row[name]})
        edges[name] = [(a + b) / 2 for a, b in zip(values, values[1:])]
    edges = {name: found for name, found in edges.items() if found}
    rules: list[Rule] = []
    left = "true"
    while len(rules) < max_rules:
        rule: Rule = ()
        for _ in range(max_conditions):
            step = _best_condition(rows, f"NOT held AND {left} AND {rule_sql(rule)}", edges)
            if step is None:
                break
            rule = tuple(c for c in rule if (c.feature, c.above) != (step.feature, step.above)) + (step,)
        if not rule:
            break
        worth = {}
        for length in range(1, len(rule) + 1):
            bad, good = _counts(rows, f"held AND {left} AND {rule_sql(rule[:length])}")
            worth[length] = (bad - good) / max(1, bad + good)
        rule = rule[:max(worth, key=lambda length: (worth[length], -length))]
        bad, good = _counts(rows, f"{left} AND {rule_sql(rule)}")
        if bad < least_caught or bad < precision * (bad + good):
            break
        rules.append(rule)
        left += f" AND NOT ({rule_sql(rule)})"
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that a document meets, else null."""
    cases = " ".join(f"WHEN {rule_sql(rule)} THEN {k}" for k, rule in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END") if rules else F.lit(None).cast("int")


def judge_quality(docs: DataFrame, labels: DataFrame, least_words: int = 20,
                  most_repeated_percent: int = 30, carried: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs`` its statistics, the columns named in ``carried``, base_failed, rule and kept.

    base_failed: fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` percent of them in repeated runs. ``rule`` is the number of
    the learned rule that rejects the document, null if none does; rules are learned from
    labelled documents that the base conditions let through. ``kept``
    is true for a document that neither rejects. Empty and null texts fail; an empty
    table gives an empty result."""
    ensure_checkpoint_dir(docs.sparkSession)
    statistics = text_statistics(docs, carried=carried).checkpoint()
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    rules = learn_rules(statistics.where(~failed), labels)
    return (statistics.withColumn("base_failed", failed).withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
