"""Web archives, source mixtures and nearest neighbours."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import draw_shards, mixed_documents, permute, plan_mixture, source_targets, words_taken
from strata.llm.neighbours import nearest_neighbours
from strata.llm.warc import page_records, read_archives, read_range, write_archives


@pytest.mark.parametrize("split_bytes", [700, 32 << 20])
def test_archives_round_trip(spark, split_bytes):
    """Pages made up for the test; one of them holds a gzip start and text that looks like a record."""
    html = ["<p>one</p>", None, "", "<p>one</p>", "WARC/1.1\r\n\r\n\x1f\x08", "é" * 5000, "<p>one</p>"]
    pages = spark.createDataFrame([(i + 10, f"http://x/{i}\r\nX: y" if i else None, t, "x") for i, t in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    records = read_archives(write_archives(pages), split_bytes)
    first = {}
    want = set()
    for i, text in enumerate(html):
        data = (text or "").encode()
        old = first.setdefault(data, i + 10)
        want.add((i + 10, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                  "response" if old == i + 10 else "revisit", None if old == i + 10 else old))
    assert {tuple(r) for r in page_records(records).collect()} == want
    assert {bytes(r.payload) for r in records.where("record_type = 'response'").collect()} == set(first)
    assert page_records(read_archives(write_archives(pages.limit(0)))).count() == 0


def test_small_payloads_are_all_responses(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    found = {r.page_id: r.refers_to for r in page_records(read_archives(write_archives(pages, 3))).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}


def test_ranges_share_records_and_skip_other_members():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    data = gzip.compress(b"no record") + b"".join(gzip.compress(record % i) for i in range(40)) + b"\x1f\x8b\x08 cut"
    found = [r[0] for start in range(0, len(data), 97) for r in read_range(io.BytesIO(data), start, start + 97)]
    assert found == [str(i) for i in range(40)]


def test_targets_share_what_is_above_the_limit():
    targets = source_targets({"a": 10, "b": 100, "c": 1000, None: 5})
    assert targets == {"a": 30, "b": 300, None: 15, "c": 770}


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_is_one_to_one(size):
    placed = permute(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))
    assert sorted(placed) == list(range(size))


def test_shards_use_up_quotas():
    quotas = np.array([5, 0, 900, 44])
    numbers, shards, before = map(np.array, zip(*draw_shards(quotas, 100, seed=3)))
    assert shards.sum(axis=0).tolist() == [5, 0, 900, 44] and (shards[:-1].sum(axis=1) == 100).all()
    assert numbers.tolist() == list(range(10)) and (before == np.cumsum(shards, axis=0) - shards).all()
    some = list(draw_shards(quotas, 100, seed=3, begin=4, end=7))
    assert [n for n, _, _ in some] == [4, 5, 6] and all((s == shards[n]).all() and (b == before[n]).all() for n, s, b in some)
    assert list(draw_shards(np.array([0, 0]), 100, seed=3)) == []


def test_small_sources_meet_their_targets(spark):
    """Made-up sources of 70, 100 and 5,000 words."""
    rows = [(k, source, "w " * size) for k, (source, size) in enumerate([("a", 70), ("b", 60), ("b", 40), ("c", 2500), ("c", 2500)])]
    taken = words_taken(plan_mixture(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(0.02, 0.05, 3)))
    found = taken.toPandas().groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert found["source_size"].tolist() == [70, 100, 5000]
    assert (abs(found["taken"] - found["target"]) <= 1 + 0.001 * found["target"]).all()


def test_mixture_comes_near_its_targets(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    taken = words_taken(plan_mixture(docs)).toPandas()
    assert len(taken) == docs.count() and (taken["taken"] <= 3 * taken["size"]).all()
    by_source = taken.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.02 * by_source["target"]).all()
    assert (by_source["size"] == by_source["source_size"]).all()


def test_mixture_of_odd_rows(odd_docs, no_docs):
    mixture = plan_mixture(odd_docs)
    taken = words_taken(mixture)
    assert taken.count() == odd_docs.count() and taken.where("size = 0 AND taken <> 0").count() == 0
    assert sorted(map(str, taken.collect())) == sorted(map(str, words_taken(plan_mixture(odd_docs)).collect()))
    assert mixed_documents(odd_docs, mixture).columns == odd_docs.columns
    assert words_taken(plan_mixture(no_docs)).count() == 0
    assert words_taken(plan_mixture(odd_docs.where("doc_id < 4"))).agg(F.sum("taken")).first()[0] == 0


def joins_by_block(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {line.split("[")[0].split()[-1] for line in plan.splitlines() if "Join [" in line and "block#" in line}


def test_taken_words_join_without_a_broadcast_of_all_blocks(spark, small_dir):
    assert joins_by_block(words_taken(plan_mixture(spark.read.parquet(f"{small_dir}/documents.parquet")))) == {"SortMergeJoin"}


def test_mixed_documents_join_without_a_broadcast_of_all_blocks(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert joins_by_block(mixed_documents(docs, plan_mixture(docs))) == {"SortMergeJoin"}


def test_neighbours_are_found_and_ranked(spark, small_dir):
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    rows = vectors.collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query in ids[ids % 50 == 0]:
        score = x @ x[ids == query][0]
        score[ids == query] = -2
        hits += len(set(ids[np.argsort(-score)[:5]]) & {i for i, _ in found[query]})
        assert all(abs(s - score[ids == i][0]) < 1e-12 for i, s in found[query])
        assert found[query] == sorted(found[query], key=lambda p: (-p[1], p[0])) and len(found[query]) == 5
    assert hits >= 0.9 * 5 * (ids % 50 == 0).sum()


def test_neighbours_of_odd_vectors(spark):
    """Made-up vectors: equal, opposite, zero, null, non-finite and of another length."""
    rows = [(0, [1.0, 0.0]), (4, [2.0, 0.0]), (3, [2.0, 0.0]), (5, [-1.0, 0.0]), (6, [0.0, 0.0]), (7, None), (8, [None, 1.0]),
            (9, [float("nan"), 1.0]), (10, [1.0, 0.0, 0.0]), (11, [float("inf"), 1.0]), (12, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, F.col("vec_id") % 5 == 0, count=2).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in found] == [(0, 1, 3), (0, 2, 4), (5, 1, 0), (5, 2, 3)]
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_complete_where_one_id_has_most_rows(spark):
    """Made-up vectors: 400 rows of id 1 lie at the query, and seven other ids on the far side."""
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, k / 1e6]) for k in range(400)] + [(k, [-1.0, float(k)]) for k in range(2, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id") == 0, count=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 8, 7, 6, 5]


def test_vectors_of_one_direction_tie(spark):
    """Made-up vectors: multiples of one vector, whose cosines differ only in the last digits."""
    vectors = spark.createDataFrame([(k, [0.1 * f, 0.7 * f, -0.3 * f]) for k, f in enumerate([1, 3, 0.7, 11, 1.3, 7, 0.9])],
                                    "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id") == 0, count=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_archived_pages_without_an_id(spark):
    pages = spark.createDataFrame([(None, "u", "same"), (3, "u", "same"), (None, None, None), (3, "u", "other")],
                                  "page_id long, url string, html string")
    found = page_records(read_archives(write_archives(pages)))
    assert sorted((str(r.page_id), r.record_type, r.payload_bytes) for r in found.collect()) == [
        ("3", "response", 4), ("3", "response", 5), ("None", "response", 0), ("None", "revisit", 4)]
    assert page_records(read_archives(write_archives(pages.limit(0)))).count() == 0
