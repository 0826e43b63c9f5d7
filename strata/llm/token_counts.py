"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their edges than the document really has. Here each whole text is encoded once,
every token is mapped back to the characters that it covers, and these spans are joined to the spans of the
sections. A token that crosses a boundary is counted once, in the section that an explicit rule names, so the counts
of a document's sections add up to its length in tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import chunks, text_bytes
from strata.llm.tokens import encoder

#: Where a token that crosses a boundary counts: with its first byte, with its last byte, or where most of its bytes
#: are (the earliest such section if several have as many).
RULES = ("first", "last", "most")


class TokenSpans:
    """Maps texts to the byte spans of their tokens.

    The tokens of a byte-level tokenizer spell out the text, so spans follow from the tokens' lengths. For others
    the library's character offsets are taken."""

    def __init__(self, path: str):
        self._encoder = encoder(path)
        if self._encoder.kind == "spaced":
            with open(path, encoding="utf-8") as file:
                config = json.load(file)
            words = config["model"]["vocab"] | {t["content"]: t["id"] for t in config["added_tokens"]}
            self._length = np.zeros(max(words.values()) + 1, np.int64)
            self._length[list(words.values())] = [len(word) for word in words]
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_file(path)

    def __call__(self, text: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each token starts and ends in ``data``, the text's bytes."""
        if self._encoder.kind == "spaced":
            length = self._length[np.frombuffer(self._encoder.encode(text), np.uint32)]
            ends = np.cumsum(length)
            return ends - length, ends
        offsets = np.array(self._tokenizer.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)
        char_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        return char_starts[offsets[:, 0]], char_starts[offsets[:, 1]]


@lru_cache(maxsize=2)
def _token_spans(path: str) -> TokenSpans:
    return TokenSpans(path)


def count_in_sections(starts: np.ndarray, ends: np.ndarray, section_starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section. Sections start at ``section_starts`` (ascending, the first at 0) and reach to the next."""
    first = np.searchsorted(section_starts, starts, "right") - 1
    last = np.searchsorted(section_starts, np.maximum(ends - 1, starts), "right") - 1
    place = last if rule == "last" else first
    if rule == "most":
        for token in np.flatnonzero(first != last):
            edges = np.concatenate([[starts[token]], section_starts[first[token] + 1:last[token] + 1], [ends[token]]])
            place[token] = first[token] + np.argmax(np.diff(edges))
    return np.bincount(place, minlength=len(section_starts))


def section_token_counts(docs: DataFrame, tokenizer: str, rule: str = "most") -> DataFrame:
    """Per line of every row of ``docs`` (doc_id, text): doc_id, section, start, n_chars, n_tokens.

    A section is a line with its line break, numbered from 0; ``start`` and ``n_chars`` count characters. ``rule`` is one of
    ``RULES``. A null or empty text has one empty section without tokens. Rows that repeat a doc_id are counted separately."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = _token_spans(tokenizer)
        for batch in batches:
            for part in chunks(batch):
                data, offsets = text_bytes(part.column("text"))
                found = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    own = data[offsets[row]:offsets[row + 1]]
                    sections = np.append(0, np.flatnonzero(own == 10) + 1)
                    if len(sections) > 1 and sections[-1] == len(own):
                        sections = sections[:-1]
                    counts = count_in_sections(*spans(text or "", own), sections, rule)
                    chars = np.append(0, np.cumsum((own & 0xC0) != 0x80))
                    found.append((np.full(len(sections), row), np.arange(len(sections)), chars[sections],
                                  np.diff(np.append(chars[sections], chars[-1])), counts))
                rows, *columns = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), *map(pa.array, columns)],
                                                 ["doc_id", "section", "start", "n_chars", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, section long, start long, n_chars long, n_tokens long")
