"""Periodic runs: stretches of words that repeat with a fixed period, and texts without the repeats.

Runs are found by internal pattern matching, for a batch of texts at once. A run of period q and at least four periods holds a
block of 2^k words, q <= 2^k, that starts at a multiple of 2^(k-1) and comes again exactly q words later. So for every such block
that occurs more than once, the next occurrence within 2^k words is looked up: the block's occurrences are a range of the suffix
array, and a wavelet matrix over that array gives the smallest position in the range beyond the block. Occurrences this close
form an arithmetic progression, whose step is the only period to try. A candidate is then extended both ways as far as the period
holds, by comparing stretches of 2^k words through their ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.text import SPACES, chunks, mix, text_bytes, word_hashes, word_starts

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _SuffixRanks:
    """Suffix array of a word sequence by prefix doubling.

    ``levels[k][i]`` is the rank of the 2^k words from i: equal stretches have equal ranks, and a rank is the place in the suffix
    array where its group begins. ``blocks`` are the aligned stretches that occur more than once: position, group and length.
    Only groups that are still tied are sorted again, so ordinary prose costs little after a few words."""

    def __init__(self, words: np.ndarray):
        count = len(words)
        self.order = np.argsort(words, kind="stable")
        by_word = words[self.order]
        rank = np.empty(count + 1, np.int64)
        rank[count] = -1
        slots = np.arange(count)
        fresh = np.append(True, by_word[1:] != by_word[:-1])
        self.levels: list[np.ndarray] = []
        self.repeated = np.zeros(0, np.int64)
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]] = []
        size = 1
        while True:
            heads = np.flatnonzero(fresh)
            group_sizes = np.diff(np.append(heads, len(slots)))
            group_starts = np.repeat(slots[heads], group_sizes)
            rank[self.order[slots]] = group_starts
            self.levels.append(rank.copy())
            tied = np.repeat(group_sizes > 1, group_sizes)
            slots, group_starts = slots[tied], group_starts[tied]
            if size == 2:
                self.repeated = slots
            if not len(slots):
                return
            places = self.order[slots]
            if size > 1:
                ends = group_starts + np.repeat(group_sizes[group_sizes > 1], group_sizes[group_sizes > 1])
                aligned = places % (size // 2) == 0
                self.blocks.append((places[aligned], group_starts[aligned], ends[aligned], size))
            key = group_starts * (count + 1) + rank[np.minimum(places + size, count)] + 1
            again = np.argsort(key, kind="stable")
            self.order[slots] = places[again]
            key = key[again]
            fresh = np.append(True, key[1:] != key[:-1])
            size *= 2

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        a, b, start = a.copy(), b.copy(), a
        for k in reversed(range(len(self.levels))):
            step = (self.levels[k][a] == self.levels[k][b]).astype(np.int64) << k
            a += step
            b += step
        return a - start

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, where a < b."""
        a, b, start = a.copy(), b.copy(), a
        for k in reversed(range(len(self.levels))):
            size = 1 << k
            near = np.maximum(a - size, 0)
            step = ((a >= size) & (self.levels[k][near] == self.levels[k][b - a + near])).astype(np.int64) << k
            a -= step
            b -= step
        return start - a


class _WaveletMatrix:
    """Finds the smallest value above a bound within any range of a fixed sequence, for many ranges at once."""

    def __init__(self, values: np.ndarray, limit: int):
        self.bits = range(max(1, int(limit).bit_length()) - 1, -1, -1)
        self.zeros: list[np.ndarray] = []
        for bit in self.bits:
            high = (values >> bit & 1).astype(bool)
            self.zeros.append(np.append(0, np.cumsum(~high)))
            values = np.concatenate([values[~high], values[high]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest value of at least ``least`` in each range [low, high), and whether there is one."""
        below = np.zeros(len(low), np.int64)
        a, b = low, high
        for bit, zeros in zip(self.bits, self.zeros):
            za, zb = zeros[a], zeros[b]
            one = (least >> bit & 1).astype(bool)
            below += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = below < high - low
        a, b, place = low[found], high[found], below[found]
        value = np.zeros(len(a), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            za, zb = zeros[a], zeros[b]
            one = place >= zb - za
            place = np.where(one, place - (zb - za), place)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return value, found


def find_runs(words: np.ndarray, least_length: int = 6, least_periods: int = 4) -> np.ndarray:
    """All runs of a sequence of 64-bit words as rows (start, length, period), by start, then period.

    A run is a stretch with smallest period q, at least ``least_length`` and ``least_periods`` * q words long, that can't be
    extended with that period. ``least_periods`` is 4 or more. Memory is about 8 bytes a word for each doubling of the longest
    repeated stretch."""
    if least_periods < 4:
        raise ValueError("runs of fewer than four periods can't be found this way")
    none = np.zeros((0, 3), np.int64)
    if len(words) < 2:
        return none
    ranks = _SuffixRanks(words)
    if not ranks.blocks:
        return none
    place, low, high = (np.concatenate([b[i] for b in ranks.blocks]) for i in range(3))
    window = np.concatenate([np.full(len(b[0]), b[3]) for b in ranks.blocks])
    matrix = _WaveletMatrix(ranks.order[ranks.repeated], len(words))
    first = np.searchsorted(ranks.repeated, low)
    after, found = matrix.successor(first, first + high - low, place + 1)
    place, window = place[found], window[found]
    close = after - place <= window
    place, after = place[close], after[close]
    before = ranks.common_before(place, after)
    period = after - place
    length = before + period + ranks.common_after(place, after)
    long = length >= np.maximum(least_length, least_periods * period)
    if not long.any():
        return none
    return np.unique(np.column_stack([place - before, period, length])[long], axis=0)[:, [0, 2, 1]]


def _collapsed(text: str | None, dropped: np.ndarray) -> bytes:
    words = (text or "").encode().split()
    if dropped.any():
        words = [word for word, drop in zip(words, dropped.tolist()) if not drop]
    return b" ".join(words)


def _runs_of_texts(texts: pa.Array, least_length: int, least_periods: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    data, offsets = text_bytes(texts)
    starts, first = word_starts(data, offsets, SPACES)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    # Words of different texts never count as equal, so no run crosses from one text into the next.
    words = word_hashes(data, starts, SPACES) ^ mix(text_of.astype(np.uint64) + np.uint64(1))
    runs = find_runs(words, least_length, least_periods)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change)[:-1] > 0
    bounds = np.searchsorted(runs[:, 0], first).astype(np.int32)
    begin = runs[:, 0] - first[text_of[runs[:, 0]]]
    found = pa.StructArray.from_arrays([pa.array(begin), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))
    kept = [_collapsed(text.as_py(), dropped[a:b]) for text, a, b in zip(texts, first[:-1], first[1:])]
    return pa.array(np.diff(first)), pa.ListArray.from_arrays(bounds, found), pa.array(kept, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    Words are split at white space and numbered from 0. ``runs`` lists each run's start, length and period, by start, then
    period. ``collapsed`` is the text's words, joined by single spaces, without those that a run repeats: each run keeps its
    first period. Null and empty texts have no words and no runs. Repeated rows are judged one by one, doc_id may be null, and
    other columns of ``docs`` are not used. An empty table gives an empty result. A text is handled whole, by one task."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *_runs_of_texts(part.column("text"), least_length, least_periods)],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        runs, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
