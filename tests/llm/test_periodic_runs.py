import random

import numpy as np
import pytest

from strata.llm.corpus_queries import run_report
from strata.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i:j + q]
            if j > i and len(stretch) >= max(6, 4 * q) and not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                found.append((i, len(stretch), q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_words_equal_brute_force():
    draw = random.Random(5)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randrange(90))]
        if words and draw.random() < 0.7:
            start, period = draw.randrange(len(words)), draw.randint(1, 1 + len(words) // 4)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert [tuple(run) for run in find_runs(np.array(words, np.uint64)).tolist()] == plain_runs(words)


def test_fewer_than_four_periods_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.uint64), least_periods=3)


def test_texts_keep_one_period_of_each_run(spark):
    texts = [(1, "so it goes on " * 6 + "end"), (2, None), (3, ""), (4, "no  run\there"), (5, "ha " * 5), (6, "ha " * 6), (6, "ha " * 6),
             (None, "é é é é é é\né")]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in texts], "doc_id long, text string, n_words int, runs string")
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=repr)
    assert got == sorted([(1, 25, [(0, 24, 4)], "so it goes on end"), (2, 0, [], ""), (3, 0, [], ""), (4, 3, [], "no run here"),
                          (5, 5, [], "ha ha ha ha ha"), (6, 6, [(0, 6, 1)], "ha"), (6, 6, [(0, 6, 1)], "ha"),
                          (None, 7, [(0, 7, 1)], "é")], key=repr)
    longest = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(docs).collect()}
    assert longest[1] == (1, 0, 24, 4, 6000) and longest[4] == (0, None, None, None, None)


def test_odd_documents(spark, odd_docs, no_docs):
    assert periodic_runs(odd_docs).count() == odd_docs.count()
    assert periodic_runs(no_docs).count() == 0
