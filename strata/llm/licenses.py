"""License scans: which licenses a text names or grants, and where.

Rules (:mod:`strata.llm.license_rules`) are ordered by priority. Each has a keyword that must be in the text before its pattern runs,
and few texts pass even the first gate. Detections that lie within one of a higher or equal priority are dropped, so
"licensed under the Apache License, Version 2.0" is one detection and not four.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.license_rules import GATES, Rule, build_rules
from strata.llm.text import LOWER, NOT_ALNUM, chunks, text_bytes, word_starts

#: Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_WORD_BYTES = bytes(np.where(NOT_ALNUM[LOWER], 32, LOWER).astype(np.uint8))

_PLACE = pa.struct([("label", pa.string()), ("start", pa.int64())])
_DETECTION = pa.struct([("label", pa.string()), ("form", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("confidence", pa.float64())])

Detection = tuple[str, str, int, int, float]


@lru_cache(maxsize=1)
def _rules() -> list[Rule]:
    return build_rules()


def words_of(text: str) -> bytes:
    """The text's words, lowered in ASCII, with one space between them."""
    return b" ".join(text.encode().translate(_WORD_BYTES).split())


class _WordNumbers:
    """Which word starts at a byte of ``words``; the words are counted once, at the first question."""

    def __init__(self, words: bytes):
        self._words, self._spaces = words, None

    def at(self, places: list[int]) -> list[int]:
        if not places:
            return []
        if self._spaces is None:
            self._spaces = np.flatnonzero(np.frombuffer(self._words, np.uint8) == 32)
        return np.searchsorted(self._spaces, places).tolist()


def _uncovered(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """The detections (start, end, rule) that lie in no other one of the same or a higher priority; of equal ones the first stays.

    One sweep for each priority, from the highest: in order of start, a detection is covered if an earlier one reaches its end."""
    kept: list[tuple[int, int, Rule]] = []
    for priority in sorted({rule.priority for _, _, rule in found}, reverse=True):
        new = [(start, -end, 1, k) for k, (start, end, rule) in enumerate(found) if rule.priority == priority]
        old = [(start, -end, 0, k) for k, (start, end, _) in enumerate(kept)]
        reached, left = -1, []
        for start, end, is_new, k in sorted(old + new):
            if not is_new or -end > reached:
                left.append((found if is_new else kept)[k])
            reached = max(reached, -end)
        kept = left
    return kept


def detect(words: bytes, numbers: _WordNumbers | None = None) -> list[Detection]:
    """(label, form, first word, word after the last, confidence) of each detection that no other one contains."""
    found = [(match.start(), match.end(), rule) for rule in _rules() if rule.keyword in words
             for match in rule.pattern.finditer(words)]
    kept = _uncovered(found)
    numbers = numbers or _WordNumbers(words)
    first, last = numbers.at([start for start, _, _ in kept]), numbers.at([end for _, end, _ in kept])
    return [(rule.label, rule.form, a, b + 1, rule.confidence) for (_, _, rule), a, b in zip(kept, first, last)]


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, places, detections, from its whole text.

    Words are runs of digits, letters a to z (A to Z lowered) and non-ASCII characters. ``places`` are all places where the
    words of one of ``phrases`` stand one after another: (label, start), in words from 0. ``detections`` are what the rules
    find: (label, form, start, end, confidence). Null and empty texts have no words and no detections."""
    sought = [(label, re.compile(rb"(?<![^ ])(?=" + re.escape(phrase.encode()) + rb"(?![^ ]))"), phrase.encode())
              for phrase, label in phrases.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                data, offsets = text_bytes(part.column("text"))
                lowered = LOWER[data]
                _, first = word_starts(lowered, offsets, NOT_ALNUM)
                flat = np.where(NOT_ALNUM[lowered], np.uint8(32), lowered).tobytes()
                places, detections = [], []
                for a, b in zip(offsets[:-1], offsets[1:]):
                    words = b" ".join(flat[a:b].split())
                    numbers = _WordNumbers(words)
                    hits = [(label, m.start()) for label, pattern, phrase in sought if phrase in words for m in pattern.finditer(words)]
                    places.append(list(zip([label for label, _ in hits], numbers.at([start for _, start in hits]))))
                    detections.append(detect(words, numbers) if any(gate in words for gate in GATES) else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), _structs(places, _PLACE),
                     _structs(detections, _DETECTION)], ["doc_id", "n_words", "places", "detections"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, places array<struct<label:string,start:long>>, detections "
             "array<struct<label:string,form:string,start:long,end:long,confidence:double>>")


def _structs(rows: list[list[tuple]], kind: pa.StructType) -> pa.ListArray:
    flat = [x for row in rows for x in row]
    columns = [pa.array([x[k] for x in flat], field.type) for k, field in enumerate(kind)]
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, [f.name for f in kind]))
