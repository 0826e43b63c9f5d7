"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Good and bad documents are
modelled as one Gaussian each, whose covariance is shrunk towards its own diagonal, and
the score is the logistic of the difference of their log densities. Training needs only the
count, sum and sum of products of each class, which the tasks add up over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import LOWER, SPACES, chunks, columns_ddl, text_bytes, word_hashes, word_starts
from strata.session import ensure_checkpoint_dir

FEATURES = ("log_words", "chars_per_word", "symbols", "bars", "exclamations", "capitals", "digits",
            "punctuation", "lines", "repeated_next", "repeated_lately")


def _bytes(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text. Shares enter as logarithms, so that a feature which is near zero
    in ordinary prose still has a well-shaped distribution, and 20 more words or characters are counted than there are,
    so that one character more or less in a very short text moves little."""
    data, offsets = text_bytes(column)
    starts, first = word_starts(data, offsets, SPACES)
    codes = word_hashes(LOWER[data], starts, SPACES)
    seen = np.zeros((len(column), 256))
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        seen[row] = np.bincount(data[a:b], minlength=256)

    def equal_words(gap: int) -> np.ndarray:
        same = np.zeros(len(codes) + 1, np.int64)
        if len(codes) > gap:
            same[gap + 1:] = np.cumsum(codes[gap:] == codes[:-gap])
        low = np.minimum(first[:-1] + gap, first[1:])
        return same[first[1:]] - same[low]

    words = np.diff(first)
    solid = seen[:, ~SPACES].sum(axis=1) - seen[:, 128:192].sum(axis=1)
    many, chars = np.maximum(words, 1), np.maximum(solid, 1)

    def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.log((count + 0.2) / (total + 20) + 0.01)

    return np.column_stack([
        np.log1p(words), np.log1p(solid / many),
        share(seen[:, _bytes("#*$%&<>")].sum(axis=1), many), share(seen[:, _bytes("|")].sum(axis=1), many),
        share(seen[:, _bytes("!")].sum(axis=1), many), share(seen[:, 65:91].sum(axis=1), chars),
        share(seen[:, 48:58].sum(axis=1), chars), share(seen[:, _bytes(".,;:?'\"()-")].sum(axis=1), many),
        share(seen[:, 10], many), share(equal_words(1), many), share(equal_words(2), many)])


def with_features(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, the ``carried`` columns, features) for every row, from its whole text; a null text counts as empty."""
    names = ["doc_id", *carried]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carried, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                x = text_features(part.column("text"))
                lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([*map(part.column, names), lists], [*names, "features"])

    return texts.mapInArrow(run, f"{columns_ddl(texts.select(names))}, features array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass(frozen=True)
class Gaussian:
    """A class by its mean and the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    @classmethod
    def fit(cls, count: float, total: np.ndarray, products: np.ndarray, shrinkage: float) -> "Gaussian":
        mean = total / count
        covariance = products / count - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), 0) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(len(mean)))
        return cls(mean, np.linalg.inv(factor), float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return -0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1) - self.log_scale


@dataclass(frozen=True)
class QualityModel:
    """Both classes and the logarithm of good to bad rows in training. A class that had no row is None."""

    good: Gaussian | None
    bad: Gaussian | None
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1: how likely each row is good. 0.5 everywhere if training had no rows at all."""
        if self.good is None or self.bad is None:
            return np.full(len(x), 0.5 + 0.5 * (self.good is not None) - 0.5 * (self.bad is not None))
        margin = self.good.log_density(x) - self.bad.log_density(x) + self.prior
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_quality(features: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Learns from every row of ``features`` that has a ``quality`` of 0 or 1 in ``labels``.

    If a document has several labels, the lowest counts."""
    marks = (labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").alias("quality")))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(FEATURES) + 1, len(FEATURES) + 1))
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows), _matrix(batch.column("features"))])
            good = batch.column("quality").to_numpy() == 1
            sums[0] += x[~good].T @ x[~good]
            sums[1] += x[good].T @ x[good]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["at", "value"])

    rows = (features.join(marks, "doc_id").select("features", F.col("quality").cast("long").alias("quality"))
            .mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value")).collect())
    sums = np.zeros(2 * (len(FEATURES) + 1) ** 2)
    for at, value in rows:
        sums[at] = value
    bad, good = (Gaussian.fit(m[0, 0], m[0, 1:], m[1:, 1:], shrinkage) if m[0, 0] else None
                 for m in sums.reshape(2, len(FEATURES) + 1, -1))
    counts = sums.reshape(2, -1)[:, 0]
    return QualityModel(good, bad, float(np.log(max(counts[1], 1) / max(counts[0], 1))))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3,
                  shrinkage: float = 0.1, carried: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the columns named in ``carried``, held_out, score, predicted.

    ``held_out`` is a condition on doc_id; rows that meet it are scored but never learned from. Only the text
    enters a score. ``predicted`` is 1 from ``threshold`` up. Empty and null texts are scored like
    any other; an empty table gives an empty result."""
    ensure_checkpoint_dir(docs.sparkSession)
    features = with_features(docs, carried).withColumn("held_out", held_out).checkpoint()
    model = fit_quality(features.where(~F.col("held_out")), labels, shrinkage)
    names = ["doc_id", *carried, "held_out"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch.column("features")))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(scores)], [*names, "score"])

    scored = features.mapInArrow(run, f"{columns_ddl(features.select(names))}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
