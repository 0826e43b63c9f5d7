"""Canonical Huffman codes of limited length, packed and unpacked with numpy.

Decoding looks up a fixed number of bits in a table. Many blocks, whose bit offsets are known, are decoded at
once: each step takes the next id of every block, so a step costs a few array operations however many
blocks there are.
"""

from __future__ import annotations

import numpy as np

LONGEST_CODE = 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """The best code lengths of at most ``longest`` bits for symbols with these positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols do not fit codes of {longest} bits")
    if n < 2:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    packages, is_leaf = np.zeros(0), []
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        merged = np.argsort(both, kind="stable")
        is_leaf.append(merged < n)
        both = both[merged]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(is_leaf):
        chosen = int(level[:taken].sum())
        lengths[:chosen] += 1
        taken = 2 * (taken - chosen)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Codebook:
    """Codes of the ids ``symbols`` (ascending), which follow from their lengths alone."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.symbols, self.lengths = symbols.astype("<u4"), lengths.astype(np.uint8)
        self.bits = int(self.lengths.max(initial=1))
        order = np.lexsort((self.symbols, self.lengths))
        spans = np.int64(1) << (self.bits - self.lengths[order].astype(np.int64))
        top = int(self.symbols.max(initial=0)) + 1
        self._length, self._code = np.zeros(top, np.int64), np.zeros(top, np.uint64)
        self._length[self.symbols] = self.lengths
        self._code[self.symbols[order]] = (np.cumsum(spans) - spans) >> (self.bits - self.lengths[order].astype(np.int64))
        self._symbol_at = np.zeros(1 << self.bits, np.uint32)
        self._length_at = np.zeros(1 << self.bits, np.int64)
        self._symbol_at[:spans.sum()] = np.repeat(self.symbols[order], spans)
        self._length_at[:spans.sum()] = np.repeat(self.lengths[order], spans)

    @classmethod
    def from_counts(cls, symbols: np.ndarray, counts: np.ndarray, longest: int = LONGEST_CODE) -> "Codebook":
        order = np.argsort(symbols)
        return cls(symbols[order], code_lengths(counts[order], longest))

    def encode(self, ids: np.ndarray, block: int) -> tuple[bytes, np.ndarray]:
        """The packed bits, and the bit offset where each run of ``block`` ids starts."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        length = self._length[ids]
        ends = np.cumsum(length)
        starts = ends - length
        word = starts >> 5
        value = self._code[ids] << (64 - (starts & 31) - length).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros((int(ends[-1]) + 31) // 32 + 1, np.uint64)
        out[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8], starts[::block]

    def decode(self, data: bytes, count: int, offsets: np.ndarray, block: int) -> np.ndarray:
        """The ``count`` ids of :meth:`encode`."""
        raw = np.frombuffer(data + b"\0\0\0\0", np.uint8).astype(np.uint32)
        window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        place, last = offsets.astype(np.int64), 8 * len(data)
        out = np.empty((min(block, count), len(place)), np.uint32)
        shift = np.uint32(32 - self.bits)
        for step in range(len(out)):
            peek = (window[place >> 3] << (place & 7).astype(np.uint32)) >> shift
            out[step] = self._symbol_at[peek]
            place = np.minimum(place + self._length_at[peek], last)
        return out.T.ravel()[:count] if len(place) else np.zeros(0, np.uint32)
