from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1")
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        good = docs.where("size(split(trim(text), '\\\\s+')) >= 20").join(labels, "doc_id", "left_semi")
        assert kept.join(good, "doc_id", "left_semi").count() >= 0.97 * good.count()


def test_quality_stages_judge_each_text_for_itself(spark, small_dir):
    """The same texts come under their own ids, without ids and under one shared id."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    some = docs.orderBy("doc_id").limit(100)
    shared = docs.agg(F.max("doc_id")).first()[0] + 1
    odd = docs.union(some.withColumn("doc_id", F.lit(None))).union(some.withColumn("doc_id", F.lit(shared)))
    own = F.col("doc_id") < shared
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, odd, small_dir).join(some.select("text"), "text", "left_semi")
        texts = [sorted(r.text for r in kept.where(rows).select("text").distinct().collect())
                 for rows in (own, F.col("doc_id").isNull(), F.col("doc_id") == shared)]
        assert texts[0] == texts[1] == texts[2] and 0 < len(texts[0]) < 100


def test_later_stages_keep_texts_without_an_own_id(spark, small_dir):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "abcd")
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (8, d), (9, a)]
    docs = spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small_dir)
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == [(0, b), (7, c), (7, d), (9, a)]
    mixed = corpus_pipeline.mix_sources(spark, kept, small_dir)
    assert mixed.columns == docs.columns
    assert sorted(((r.doc_id or 0), r.text) for r in mixed.collect()) == [(0, b), (7, c), (7, d), (9, a)]


def test_run_packs_what_is_left(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_stages_on_clashing_names_and_empty_tables(spark, small_dir):
    """Made-up columns that bear names which the stages use themselves."""
    names = ["chosen_key", "chosen_id", "row_key", "rest", "mix_times"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(80).select("*", *(F.lit(1).alias(n) for n in names)).checkpoint()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, small_dir)
        assert name == "packing" or kept.columns == docs.columns
        assert kept.count() > 0 and stage(spark, docs.limit(0), small_dir).count() == 0
