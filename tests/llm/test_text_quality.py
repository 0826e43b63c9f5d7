"""License scan, quality rules and quality classifier."""

import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm.license_rules import GATES, LICENSES, build_rules
from strata.llm.licenses import PHRASES, detect, scan_licenses, words_of
from strata.llm.quality_classifier import score_quality
from strata.llm.quality_rules import judge_quality, learn_rules, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


@pytest.mark.parametrize("text, label, form", [
    ('Licensed under the Apache License, Version 2.0 (the "License")', "apache-2", "grant"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3", "identifier"),
    ("see https://creativecommons.org/licenses/by/4.0/", "cc-by", "address"),
    ("This work is CC BY-NC-SA 4.0.", "cc-by-nc-sa", "name"),
    ("This work is CC BY-NC-ND 4.0.", "cc-by-nc-nd", "name"),
    ("Released under CC BY-ND 4.0", "cc-by-nd", "grant"),
])
def test_longest_license_signature_wins(text, label, form):
    assert [d[:2] for d in detect(words_of(text))] == [(label, form)]


def test_license_keywords_and_gates_let_matches_through():
    for text in ("released under the bsd 3 clause license", "do what the fuck you want to public license", "cc0 1 0 universal",
                 "free and unencumbered software released into the public domain", "gnu gpl", "all rights reserved"):
        words = words_of(text)
        matching = [r for r in build_rules() if r.pattern.search(words)]
        assert matching and all(r.keyword in words for r in matching) and any(gate in words for gate in GATES)


def spellings(pattern):
    """Every text that a pattern of plain text, groups, character sets and question marks matches."""
    part = re.search(r"\(\?:([^()]*)\)\??|\[([^]]*)\]\??|([^()])\?", pattern)
    if part is None:
        return {pattern}
    group, letters, letter = part.groups()
    choices = [*(group.split("|") if group is not None else letters or letter), *([""] if part[0].endswith("?") else [])]
    return set().union(*(spellings(pattern[:part.start()] + choice + pattern[part.end():]) for choice in choices))


def test_every_spelling_of_a_license_passes_gates_and_keywords():
    rules = {(rule.label, rule.form): rule for rule in build_rules()}
    for line in LICENSES.strip().splitlines():
        label, identifier, name, address = line.split(" | ")
        for form, start, pattern in (("identifier", "spdx license identifier ", identifier), ("address", "https ", address),
                                     ("grant", "released under ", name), ("reference", "see ", name), ("name", "", name)):
            for text in spellings(pattern):
                words, rule = (start + text).encode(), rules[label, form]
                assert rule.pattern.fullmatch(words) and rule.keyword in words, (label, form, words)
                assert any(gate in words for gate in GATES), words


def test_license_places_match_a_plain_search(odd_docs, no_docs, spark, small_dir):
    docs = odd_docs.select("doc_id", "text").where("doc_id <> 5").union(
        spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    found = {r.doc_id: (r.n_words, sorted(tuple(p) for p in r.places)) for r in scan_licenses(docs).collect()}
    for doc_id, text in docs.collect():
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(label, i) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert found[doc_id] == (len(words), sorted(places))
    assert scan_licenses(odd_docs).count() == odd_docs.count()
    assert scan_licenses(no_docs).count() == 0


def _statistics(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_text_statistics_match_plain_python(odd_docs, spark, small_dir):
    docs = odd_docs.select("doc_id", "text").union(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = sorted(tuple(r[c] for c in columns) for r in text_statistics(docs).collect())
    assert got == sorted(_statistics(r.text) for r in docs.collect())


def test_quality_rules_separate_labelled_rows(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_quality(docs, labels).where("NOT base_failed").join(labels, "doc_id")
    wrong = judged.where("kept <> (quality = 1)").count()
    assert wrong <= 0.02 * judged.count()


def test_quality_rules_on_odd_rows(odd_docs, no_docs, labels):
    judged = judge_quality(odd_docs, labels)
    assert judged.count() == odd_docs.count()
    assert {r.doc_id for r in judged.where("kept").collect()} <= {5, 6}
    assert judge_quality(no_docs, labels).count() == 0
    assert learn_rules(text_statistics(odd_docs), labels.where("quality = 1")) == []


def test_classifier_on_held_out_labels(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(docs, labels, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    held = scored.where("held_out").join(labels.where("quality in (0, 1)"), "doc_id")
    assert held.where("predicted = quality").count() >= 0.95 * held.count() > 0
    flipped = labels.withColumn("quality", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                                                  1 - F.col("quality")).otherwise(F.col("quality")))
    again = score_quality(docs, flipped, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    assert scored.join(again.withColumnRenamed("score", "s"), "doc_id").where("abs(score - s) > 1e-9").count() == 0


def test_classifier_on_odd_rows(odd_docs, no_docs, labels):
    scores = [r.score for r in score_quality(odd_docs, labels, F.lit(False)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in score_quality(odd_docs, labels.limit(0), F.lit(False)).collect()} == {0.5}
    assert {r.predicted for r in score_quality(odd_docs, labels.where("quality = 1"), F.lit(False)).collect()} == {1}
    assert score_quality(no_docs, labels, F.lit(False)).count() == 0


@pytest.mark.parametrize("text,label", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met:", "bsd"),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
     "from this software without specific prior written permission.", "bsd-3"),
    ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND "
     "DISTRIBUTION", "apache-2"),
    ("The GNU General Public License is a free, copyleft license for software and other kinds of works.", "gpl-3"),
    ("Licensed under GPLv3", "gpl-3"), ("released under the GPL v2", "gpl-2"), ("License: Apache-2.0", "apache-2"),
    ("This code is LGPLv2.1.", "lgpl-2.1"), ("License: MIT", "mit")])
def test_license_texts_and_short_names(text, label):
    words = words_of(text)
    assert any(gate in words for gate in GATES)
    assert label in [found[0] for found in detect(words)]


def test_detections_equal_comparing_each_with_all():
    """Made-up text full of license mentions, also as one of some megabytes."""
    parts = ["licensed under the apache license version 2 0", "mit license", "see the gnu general public license version 3", "word",
             "license mit", "creative commons attribution non commercial", "https opensource org licenses mit", "gpl v2"]
    words = " ".join(parts[(k * k + k // 3) % len(parts)] for k in range(120)).encode()
    found = [(-rule.priority, m.start() - m.end(), m.start(), m.end(), k, rule) for k, rule in enumerate(build_rules())
             for m in rule.pattern.finditer(words)]
    kept = []
    for _, _, start, end, _, rule in sorted(found, key=lambda d: d[:5]):
        if not any(a <= start and end <= b for a, b, _ in kept):
            kept.append((start, end, rule))
    want = [(rule.label, rule.form, words.count(b" ", 0, start), words.count(b" ", 0, end) + 1, rule.confidence)
            for start, end, rule in kept]
    assert sorted(detect(words)) == sorted(want)
    before = time.process_time()
    assert len(detect(b" ".join([words] * 1000))) >= 1000 * (len(want) - 2)
    assert time.process_time() - before < 60
