"""The operators with their production settings, over a folder of tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.licenses import scan_licenses
from strata.llm.mixing import plan_mixture, words_taken
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.neighbours import nearest_neighbours
from strata.llm.packing import pack_documents
from strata.llm.periodic_runs import periodic_runs
from strata.llm.quality_classifier import score_quality
from strata.llm.quality_rules import judge_quality
from strata.llm.search import rank_documents
from strata.llm.token_counts import section_token_counts
from strata.llm.token_files import read_token_files, write_token_files
from strata.llm.tokens import tokenizer_file
from strata.llm.url_filters import UrlRule, judge_urls
from strata.llm.warc import page_records, read_archives, write_archives

#: Rules for urls: verdict, host with its subdomains, start of the path.
URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in each document: where phrases stand, all labels, and how sure the surest detection is."""
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    starts = F.col("places.start")
    named = F.array_distinct(F.col("places.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("detections.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("detections.confidence"), F.lit(0.0))).alias("score"),
        "detections")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                            end_id=0, most_tokens=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each group to keep."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as it is read back from the web archives that were written of all pages."""
    return page_records(read_archives(write_archives(_table(spark, tables_dir, "pages"))))


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as it is read back from the corpus's token-id files: position, length and checksum of its ids."""
    files = write_token_files(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture of all sources by weight takes from each document."""
    taken = words_taken(plan_mixture(_table(spark, tables_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth vector."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, count=5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of each document, learned from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), held_out)


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in each line of each document, from one encoding of the whole document."""
    return section_token_counts(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the learned quality rules keep it."""
    judged = judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "rule")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), count=10)


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: how many, the longest one, and checksums of all runs and of the text without
    repeats."""
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("back"), (-run["period"]).alias("short"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.back")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.short")).alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")


def url_report(pages: DataFrame) -> DataFrame:
    """Whether each page's url is allowed: by the longest rule that fits it, else by the links of its host."""
    return judge_urls(pages, URL_RULES)
