"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash table projects unit vectors on a few random Gaussian directions and cuts each projection into cells; the cells together
are a bucket. A query's neighbour lies most likely in the query's own bucket, then in those whose cells are
nearest to the query's projections. Each table's buckets are visited in this order until they have given a set share of the
rows, and some hundred at least; what the tables give is merged, and the exact cosine ranks it.

Rows and queries are dealt into blocks, and each pair of a row block and a query block is one task's work, so
a task's memory does not depend on how many rows there are or how many are alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cosines are ranked in steps of one over this, well above their rounding errors.
_LEVELS = 1e12


@dataclass(frozen=True)
class HashTables:
    """How vectors are hashed and searched. ``share`` of a block's rows are visited in each of the ``tables``, and more than
    ``least`` rows if the block has them.

    With these values at least nine in ten true neighbours are found even among independent random
    vectors, which have no structure to go by; where neighbours are close, a far smaller share does."""

    tables: int = 8
    directions: int = 8
    width: float = 2.5
    share: float = 0.2
    least: int = 256
    seed: int = 1

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """Per table, vector and direction the projection in units of the cell width."""
        random = np.random.default_rng(self.seed)
        axes = random.normal(size=(self.tables, unit.shape[1], self.directions))
        shifts = random.uniform(0, 1, (self.tables, 1, self.directions))
        return np.matmul(unit, axes) / self.width + shifts

    def candidates(self, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Whether each query (first axis) meets each row (second) in a visited bucket. Both are unit vectors."""
        met = np.zeros((len(queries), len(rows)), bool)
        for places, wanted in zip(self.cells(rows), self.cells(queries)):
            cells, bucket, size = np.unique(np.floor(places), axis=0, return_inverse=True, return_counts=True)
            miss = np.zeros((len(queries), len(cells)))
            for k in range(self.directions):
                gap = wanted[:, k, None] - cells[:, k]
                miss += np.maximum(np.maximum(-gap, gap - 1), 0) ** 2
            order = np.argsort(miss, axis=1)
            before = np.cumsum(size[order], axis=1) - size[order]
            visited = np.zeros(miss.shape, bool)
            np.put_along_axis(visited, order, (before < self.share * len(rows)) | (before <= self.least), axis=1)
            met |= visited[:, bucket.ravel()]
        return met


def _vectors(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.diff(values, prepend=values[:1] - 1))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5, tables: HashTables = HashTables(),
                       block_rows: int = 16384, query_rows: int = 4096) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) that meets ``is_query`` its ``count`` nearest other rows.

    Columns: query_id, rank (from 1), vec_id, score (the cosine, in double precision), nearest first and
    ties by the smaller vec_id. Scores that differ by less than their rounding errors, as those of vectors of one direction do, are
    ties. Null and zero vectors and those with null or non-finite
    components take no part, and vectors of different lengths are never compared. Rows that repeat a vec_id count as one
    candidate with the best of their scores, and are no neighbours of each other. A query has fewer than ``count`` neighbours
    only if there are no more candidates."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")
                            ).where("vec_id is not null and embedding is not null").where(~odd).where(
        F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    row_blocks, query_blocks = max(1, -(-total // block_rows)), max(1, -(-asked // query_rows))
    dealt = F.xxhash64("vec_id", F.lit(7))
    rows = usable.select("size", F.pmod(dealt, F.lit(row_blocks)).cast("int").alias("block"), "vec_id", "embedding",
                         F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"))
    queries = usable.where("is_query").select(
        "size", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("block"), "vec_id", "embedding",
        F.pmod(dealt, F.lit(query_blocks)).cast("int").alias("part"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            ids, query_ids = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            x, y = (_unit(_vectors(t.column("embedding"), t.num_rows)) for t in (rows, queries))
            for start in range(0, len(y), 256):
                some = y[start:start + 256]
                for query_id, query, met in zip(query_ids[start:], some, tables.candidates(x, some)):
                    near = np.flatnonzero(met & (ids != query_id))
                    first = _run_starts(ids[near])
                    if len(first) < count:
                        near = np.flatnonzero(ids != query_id)
                        first = _run_starts(ids[near])
                    score = (x[near] * query).sum(axis=1)
                    level = np.round(score * _LEVELS).astype(np.int64)
                    if len(first) < len(near):
                        near, score, level = near[first], np.maximum.reduceat(score, first), np.maximum.reduceat(level, first)
                    if len(near) > count:
                        best = level >= np.partition(level, -count)[-count]
                        near, score, level = near[best], score[best], level[best]
                    order = np.lexsort((ids[near], -level))[:count]
                    found.append((np.full(len(order), query_id), ids[near[order]], level[order], score[order]))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "level", "score"])

    keys = ["size", "block", "part"]
    near = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, level long, score double")
    best = near.groupBy("query_id", "vec_id").agg(F.max("level").alias("level"), F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("level"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
