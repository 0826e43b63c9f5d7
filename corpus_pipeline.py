"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)``. All but the last return rows with the columns of ``docs``; labels
come from ``<tables_dir>/labels.parquet``.

Documents are told apart by doc_id and text together. So a doc_id may be null or shared by different texts: each text is judged
for itself, and none is lost to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.mixing import mixed_documents, plan_mixture
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.packing import pack_documents
from strata.llm.quality_classifier import score_quality
from strata.llm.quality_rules import judge_quality
from strata.llm.tokens import tokenizer_file
from strata.session import new_run_folder


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def _row_key() -> Column:
    """A hash of doc_id and text."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", _row_key().alias("row_key"))


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and key are in ``chosen`` (doc_id, row_key)."""
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("row_key").alias("chosen_key")).distinct()
    same = (_row_key() == F.col("c.chosen_key")) & F.col("doc_id").cast("long").eqNullSafe(F.col("c.chosen_id"))
    return docs.alias("d").join(chosen.alias("c"), same, "left_semi")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that neither the base conditions nor the learned rules reject."""
    return _only(docs, judge_quality(_keyed(docs), _labels(spark, tables_dir), carried=["row_key"]).where("kept"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that the classifier, learned from all labels of these documents, calls good."""
    scores = score_quality(_keyed(docs), _labels(spark, tables_dir), F.lit(False), carried=["row_key"])
    return _only(docs, scores.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its runs of five words: that with the smallest doc_id."""
    texts = docs.select(_row_key().alias("doc_id"), F.col("doc_id").cast("long").alias("given_id"), "text")
    first = F.min(F.struct(F.col("given_id").isNull().alias("unnamed"), F.col("given_id").alias("doc_id"),
                           F.col("doc_id").alias("row_key")))
    chosen = near_duplicate_groups(texts, carried=["given_id"]).groupBy("component_id").agg(first.alias("first"))
    return _only(docs, chosen.select("first.doc_id", "first.row_key")).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come in their target weights."""
    own = ("source", "text")
    rest = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in own))
    keyed = docs.select(_row_key().alias("doc_id"), *own, rest.alias("rest"))
    mixed = mixed_documents(keyed, plan_mixture(keyed))
    return mixed.select(*(F.col(name) if name in own else F.col("rest").getField(name).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 2048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, most_tokens=2048)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``<tables_dir>/documents.parquet``; each result is written to the shared storage and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
