import re
from itertools import combinations

import numpy as np

from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.sketches import sketch_sets
from strata.operators.components import connected_components

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _groups(rows, width, percent=80):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}


def _found(docs, width):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, width).collect()}


def test_groups_match_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    assert _found(docs, 2) == _groups(docs.collect(), 2)


def test_one_large_group_of_near_copies(spark):
    """Made-up copies of one text with a few words changed, many pairs of which are just above or below the threshold."""
    random = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for doc_id in range(150):
        words = list(base)
        for place in random.choice(120, random.integers(0, 14), replace=False):
            words[place] = f"n{doc_id}x{place}"
        rows.append((doc_id + 1, " ".join(words)))
    assert _found(spark.createDataFrame(rows, "doc_id long, text string"), 2) == _groups(rows, 2)


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == odd_docs.count()
    assert [found[i].n_shingles for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert found[6].component_id == 5 and not found[6].kept and found[5].kept and found[4].kept
    assert near_duplicate_groups(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(7, 7), (3, 260), (260, 259)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(100, 141)} == {100}
    assert {found[i] for i in [3, 7, *range(200, 261)]} == {3}


def test_sketches_estimate_similarity_and_fill_for_any_size():
    random = np.random.default_rng(1)
    numbers = random.integers(1, 2**63, 3000, dtype=np.uint64)
    sketches = sketch_sets([numbers[:2000], numbers[500:2500], numbers[:1]], 512)
    assert abs((sketches[0] == sketches[1]).mean() - 0.6) < 0.1
    assert (sketches[2] != np.uint64(2**64 - 1)).all()
