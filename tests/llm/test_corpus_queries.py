"""The corpus reports, column by column, against plain Python over whole tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import corpus_queries
from strata.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet").collect()


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def token_ids(docs, name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {doc.doc_id: tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [end_id] for doc in docs}


def test_licenses(spark, tables, docs):
    found = by_id(corpus_queries.license_report(spark, tables))
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    assert len(found) == len(docs)
    for doc in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (doc.text or "").translate(LOWER))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        row, starts = found[doc.doc_id], [i for i, _ in places]
        assert tuple(row)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                   ",".join(sorted({label for _, label in places})))
        labels = row.labels.split(",") if row.labels else []
        assert labels == sorted(set(labels)) and {label for _, label in places} <= set(labels) and 0 <= row.score <= 1


def test_packing(spark, tables, docs):
    rows = corpus_queries.packed_sequences(spark, tables).collect()
    want = {(doc_id, k): (2048 * k, len(ids[2048 * k:][:2048]), crc(ids[2048 * k:][:2048]))
            for doc_id, ids in token_ids(docs, "word_bpe_49k.json", 0).items() for k in range(-(-len(ids) // 2048))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= 1 + 1.02 * -(-sum(length for _, length, _ in want.values()) // 2048)


def test_near_duplicates(spark, tables, docs):
    sets = {}
    for doc in docs:
        words = WORD.findall((doc.text or "").translate(LOWER))
        sets[doc.doc_id] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    ids, smallest = sorted(sets), {doc_id: doc_id for doc_id in sets}
    holders = {}
    for doc_id in ids:
        for shingle in sets[doc_id]:
            holders.setdefault(shingle, []).append(doc_id)
    for a in ids:
        common = Counter(b for shingle in sets[a] for b in holders[shingle] if b < a)
        for b, both in common.items():
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and smallest[a] != smallest[b]:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = {doc_id: low if label == high else label for doc_id, label in smallest.items()}
    found = by_id(corpus_queries.near_duplicate_report(spark, tables))
    assert {i: tuple(r)[1:4] for i, r in found.items()} == {i: (len(sets[i]), smallest[i], i == smallest[i]) for i in ids}


def test_archived_pages(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    first = {}
    for page in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(page.html or "", page.page_id)
    want = {}
    for page in pages:
        payload, original = (page.html or "").encode(), first[page.html or ""]
        again = original != page.page_id
        want[page.page_id] = (page.page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                              "revisit" if again else "response", original if again else None)
    assert {i: tuple(r)[:5] for i, r in by_id(corpus_queries.archived_pages(spark, tables), "page_id").items()} == want


def test_token_files(spark, tables, docs):
    ids, start, want = token_ids(docs, "byte_bpe_50k.json", 2), 0, {}
    for doc_id in sorted(ids):
        want[doc_id] = (doc_id, start, len(ids[doc_id]), crc(ids[doc_id]))
        start += len(ids[doc_id])
    assert {i: tuple(r) for i, r in by_id(corpus_queries.token_file_report(spark, tables)).items()} == want


def test_source_mixture(spark, tables, docs):
    found = by_id(corpus_queries.source_mixture_report(spark, tables))
    sizes, taken, targets = Counter(), Counter(), {}
    for doc in docs:
        row = found[doc.doc_id]
        assert row["size"] == len(WORD.findall(doc.text or "")) and row.taken <= 3 * row["size"]
        sizes[doc.source] += row["size"]
        taken[doc.source] += row.taken
        targets[doc.source] = row.target
    assert all(found[doc.doc_id].source_size == sizes[doc.source] for doc in docs)
    assert sum(targets.values()) == pytest.approx(sizes.total())
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    free = [(targets[name] / (1 + k % 3)) for k, name in enumerate(names) if targets[name] < 2.999 * sizes[name]]
    assert max(free) == pytest.approx(min(free))
    assert all(targets[name] <= 3 * sizes[name] + 1e-6 and abs(taken[name] - targets[name]) <= 2 + 0.005 * targets[name] for name in names)


def test_nearest_vectors(spark, tables):
    rows = [r for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for r in corpus_queries.nearest_vectors(spark, tables).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(ids[ids % 50 == 0].tolist())
    hits = 0
    for query, ranks in found.items():
        score = x @ x[ids == query][0]
        score[ids == query] = -2
        assert sorted(ranks) == [1, 2, 3, 4, 5]
        assert all(abs(s - score[ids == i][0]) < 1e-12 for i, s in ranks.values())
        hits += len({i for i, _ in ranks.values()} & set(ids[np.lexsort((ids, -score))[:5]].tolist()))
    assert hits >= 0.9 * 5 * len(found)


def test_quality_scores(spark, tables, docs):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    found = by_id(corpus_queries.quality_scores(spark, tables))
    assert set(found) == {doc.doc_id for doc in docs}
    for doc_id, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    judged = [row.predicted == labels[i] for i, row in found.items() if row.held_out and labels.get(i) is not None]
    assert not judged or np.mean(judged) > 0.8


def test_tokens_of_lines_add_up(spark, tables, docs):
    counted = Counter()
    for row in corpus_queries.section_tokens(spark, tables).collect():
        counted[row.doc_id] += row.n_tokens
    assert {i: len(ids) - 1 for i, ids in token_ids(docs, "byte_bpe_50k.json", 2).items() if len(ids) > 1} == +counted


def test_quality_verdicts(spark, tables, docs):
    found = by_id(corpus_queries.quality_verdicts(spark, tables))
    for doc in docs:
        text = doc.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = len({i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(8)})
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        row = found[doc.doc_id]
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        assert tuple(row)[:7] == (doc.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  lines.total() - len(lines), repeated, failed)
        assert not (failed and row.kept)
