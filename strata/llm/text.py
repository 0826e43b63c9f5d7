"""Word-level helpers over Arrow string columns.

Texts are handled as one flat array of UTF-8 bytes, so a batch of documents is
split, counted and hashed with a handful of numpy calls and no loop over words.
Work goes in chunks of a few megabytes, which bounds memory however many rows
an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20

#: Bytes that end a word: space and tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII byte but digits and letters (upper-case letters are lowered first).
NOT_ALNUM = np.zeros(256, bool)
NOT_ALNUM[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, np.uint64(0xD6E8FEB86659FD93)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes of text each; a longer text gets a slice of its own."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def columns_ddl(rows: DataFrame) -> str:
    """The columns of ``rows`` as a schema string."""
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts (one entry more than rows); nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start, and per text the index of its first word (one entry more than texts)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over random codes of its bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = _POWERS
    if (longest := int(lengths.max())) > len(powers):
        powers = np.cumprod(np.full(longest, powers[0]))
    values = np.where(separators, np.uint64(0), _BYTE_CODES)[data[starts[0]:]] * powers[place]
    return mix(np.add.reduceat(values, starts - starts[0]))


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words.

    ASCII letters are lowered and words are split at white space. A text of
    fewer words has its whole word sequence as its one shingle; one without
    words has none."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, first = word_starts(data, offsets, SPACES)
    words = word_hashes(data, starts, SPACES)
    runs = words[:max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        runs = runs * _STEP + words[k:k + len(runs)]
    runs = mix(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        elif b > a:
            whole = words[a]
            for w in words[a + 1:b]:
                whole = whole * _STEP + w
            yield mix(np.array([whole ^ np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
