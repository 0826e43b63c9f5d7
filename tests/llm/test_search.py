import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import search
from strata.llm.corpus_queries import benchmark_matches


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def plain_ranking(docs, items, count=10):
    """Scores every document for every item."""
    found = [(doc_id, terms_of(text)) for doc_id, text in docs]
    n_docs, total = sum(bool(terms) for _, terms in found), sum(terms.total() for _, terms in found)
    holding = Counter(term for _, terms in found for term in terms)
    out = []
    for item_id, text in items:
        query = terms_of(text)
        scored = []
        for doc_id, terms in found:
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * (10 + 90 * terms.total() * n_docs // total)))
                        for t in query if t in terms)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_matches_equal_scoring_every_document(spark, tables, request):
    folder = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, benchmark_matches(spark, folder).collect())) == plain_ranking(docs, items)


def test_many_small_shards_and_query_blocks(spark, monkeypatch):
    draw = np.random.default_rng(3)
    text = lambda size: " ".join(f"w{int(x)}" for x in draw.zipf(1.4, size) % 300)
    docs = [(i, text(draw.integers(1, 60))) for i in range(900)] + [(900 + i, "w1 w2 w3") for i in range(40)]
    items = [(i, text(12)) for i in range(30)] + [(30, "w1 w2 w3"), (31, None), (32, "unknownterm"), (33, "?!")]
    monkeypatch.setattr(search, "_TERMS_PER_PASS", 100)
    monkeypatch.setattr(search, "_SHARD_CELLS", 0)
    got = search.rank_documents(spark.createDataFrame(docs, "doc_id int, text string").repartition(3),
                                spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((int(i), *rest) for i, *rest in got.collect()) == plain_ranking(docs, items)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "row without an id"), (1, "row without an id"), (2, "again"), (3, "")],
                                  "item_id long, text string")
    want = plain_ranking(odd_docs.select("doc_id", "text").collect(), {(r.item_id, r.text) for r in items.collect()})
    assert sorted(map(tuple, search.rank_documents(odd_docs, items).collect()), key=repr) == sorted(want, key=repr)
    assert search.rank_documents(no_docs, items).count() == 0
    assert search.rank_documents(odd_docs, items.limit(0)).count() == 0
