"""Packs tokenized documents into training sequences by vector best fit.

Every piece of a document asks for some of three capacities of a sequence: tokens, documents and attention cost
(the square of its length, as each token attends within its document). Pieces are placed
from the longest down, each in the open sequence that has room in all three and fits best.
Pieces are dealt at random into groups of some thousand, which are packed independently. A
group leaves about one sequence part-filled, so the number of sequences stays within
a fraction of a percent of the least possible, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import chunks
from strata.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def best_fit(demands: np.ndarray, capacities: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The bin of each item, given what each item needs (rows) of each capacity (columns).

    Items are placed in their order. Of the bins with room in every capacity, ``norm`` takes that which has
    the smallest weighted norm of what would be left, ``dot`` that with the largest weighted dot product of
    the demand and the room. Ties go to the oldest bin. A new bin is opened only if none has room."""
    if (demands > capacities).any():
        raise ValueError("an item exceeds a bin's capacity")
    need = demands / capacities
    room = np.empty((demands.shape[1], len(need)))
    names = np.empty(len(need), np.int64)
    smallest = np.minimum.accumulate(need[::-1], axis=0)[::-1]
    found = np.empty(len(need), np.int64)
    open_bins = made = 0
    for item, wanted in enumerate(need):
        if item % 256 == 0 and open_bins:
            usable = (room[:, :open_bins] >= smallest[item][:, None] - 1e-12).all(axis=0)
            open_bins = int(usable.sum())
            room[:, :open_bins] = room[:, :len(usable)][:, usable]
            names[:open_bins] = names[:len(usable)][usable]
        left = room[:, :open_bins] - wanted[:, None]
        fits = (left >= -1e-12).all(axis=0)
        if fits.any():
            value = weights @ left ** 2 if rule == "norm" else -(weights * wanted) @ room[:, :open_bins]
            place = int(np.argmin(np.where(fits, value, np.inf)))
        else:
            place = open_bins
            room[:, place], names[place] = 1.0, made
            open_bins, made = open_bins + 1, made + 1
        room[:, place] -= wanted
        found[item] = names[place]
    return found


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, most_tokens: int) -> DataFrame:
    """The ids of each whole text and an end id, cut where they exceed ``most_tokens``: one row per piece.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as empty and gives the end id alone."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part in chunks(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encode(text or "") + end
                    for k, start in enumerate(range(0, len(ids), 4 * most_tokens)):
                        piece = ids[start:start + 4 * most_tokens]
                        rows.append((doc_id, k, start // 4, len(piece) // 4, piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _packer(most: np.ndarray, weights: np.ndarray, rule: str) -> Callable[[pa.Table], pa.Table]:
    def pack(group: pa.Table) -> pa.Table:
        length = group.column("length").to_numpy()
        order = np.lexsort((group.column("piece").to_numpy(), group.column("doc_id").to_numpy(), -length))
        sizes = length[order].astype(float)
        bins = best_fit(np.column_stack([sizes, np.ones_like(sizes), sizes ** 2]), most, weights, rule)
        by_bin = np.argsort(bins, kind="stable")
        order, bins, sizes = order[by_bin], bins[by_bin], length[order[by_bin]]
        before = np.cumsum(sizes) - sizes
        first = np.searchsorted(bins, bins)
        sequence = bins + (group.column("pack")[0].as_py() << 32)
        return (group.take(pa.array(order)).drop_columns(["pack"])
                .append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(before - before[first])))

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, most_tokens: int = 2048,
                   most_documents: int | None = None, most_attention: int | None = None,
                   weights: tuple[float, float, float] = (1.0, 0.01, 0.01), rule: str = "norm",
                   group_documents: int = 8192) -> DataFrame:
    """Packs every row of ``docs`` (doc_id, text) into sequences of at most ``most_tokens`` tokens.

    One row per piece: doc_id, piece, start (the document's ids before it), length, ids,
    sequence_id, offset (place in the sequence, without gaps). Only documents longer than a sequence are
    cut. ``most_documents`` and ``most_attention`` (the sum of squared lengths) bind only if given; the latter
    must admit one full piece. Rows may repeat; an empty table gives an empty result."""
    most = np.array([most_tokens, most_documents or most_tokens, most_attention or most_tokens ** 2], float)
    groups = max(1, round(docs.count() / group_documents))
    pieces = token_pieces(docs, tokenizer, end_id, most_tokens).withColumn(
        "pack", F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(groups)))
    return pieces.groupBy("pack").applyInArrow(
        _packer(most, np.array(weights), rule), PIECES + ", sequence_id long, offset long")
