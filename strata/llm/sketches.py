"""Fixed-size similarity sketches of hashed sets, filled by rounds of bin placement.

A sketch has ``size`` coordinates. In each round every element of the set lands
in one bin with a random value, and a bin keeps its smallest. Values of a later
round are larger than any of an earlier one, so rounds stop as soon as every
coordinate is filled, which for large sets is after one or two. From round
``size`` on, all elements go to one bin after another, so a sketch is full after
``2 * size`` rounds however small the set is. Two sets agree in a coordinate with
a probability equal to their Jaccard similarity, and the number of equal
coordinates is concentrated around its mean as with independent hash functions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from strata.llm.text import mix


def _seeds(rounds: int) -> np.ndarray:
    return mix(np.arange(1, rounds + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def sketch_sets(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` 64-bit coordinates for each non-empty set of 64-bit hashes."""
    lengths = np.array([len(s) for s in sets], np.int64)
    if not len(sets):
        return np.zeros((0, size), np.uint64)
    if not lengths.all():
        raise ValueError("an empty set has no sketch")
    empty = np.uint64(2**64 - 1)
    out = np.full(len(sets) * size, empty)
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), lengths)
    for turn, seed in enumerate(_seeds(2 * size)):
        values = mix(elements ^ seed)
        if turn < size:
            bins = ((values >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            values = mix(values)
        else:
            bins = turn - size
        places = owner * size + bins
        free = out[places] == empty
        np.minimum.at(out, places[free], values[free] >> np.uint64(1))
        full = (out.reshape(-1, size) != empty).all(axis=1)
        if full.all():
            break
        if full[owner].any():
            keep = ~full[owner]
            elements, owner = elements[keep], owner[keep]
    return out.reshape(-1, size)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Per sketch one 64-bit key for each of ``bands`` equal runs of coordinates."""
    rows = sketches.shape[1] // bands
    parts = sketches[:, :bands * rows].reshape(len(sketches), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys
