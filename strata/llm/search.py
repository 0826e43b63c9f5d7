"""Ranked lexical search: the best documents for each of a set of queries, exactly.

Documents are searched where they lie, a few thousand at a time. For each such shard a task builds posting lists whose documents
are ordered by similarity and cut into small blocks. Each block has a summary: for every term that is asked for together with the
list's term, the greatest impact it has in any of the block's documents. A query goes through the lists of its terms, weightiest first, and skips a block only if its summary
shows that no document in it can reach the query's best so far. Only each task's best documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import LOWER, NOT_ALNUM, chunks, text_bytes, word_hashes, word_starts
from strata.session import ensure_checkpoint_dir

#: Distinct terms of one block of queries; a larger set of queries is searched block by block.
_TERMS_PER_PASS = 50_000
#: Numbers in a shard's table of impacts, which bounds its memory.
_SHARD_CELLS = 1 << 24
_MOST_DOCS = 4096
_BLOCK_DOCS = 32
_MERGE_GROUPS = 256


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and per text the index of its first (one entry more than texts)."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, first = word_starts(data, offsets, NOT_ALNUM)
    return word_hashes(data, starts, NOT_ALNUM), first


class _Queries(NamedTuple):
    """Queries with at least one term: their ids, the sorted hashes of all their terms, and each one's places among those."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def _query_blocks(items: DataFrame) -> Iterator[_Queries]:
    """The queries in blocks of about ``_TERMS_PER_PASS`` terms, so that a block fits into memory however many there are."""
    ids, found, size = [], [], 0

    def block() -> _Queries:
        vocabulary = np.unique(np.concatenate(found))
        return _Queries(ids, vocabulary, [np.searchsorted(vocabulary, terms) for terms in found])

    for row in items.select("item_id", "text").distinct().toLocalIterator():
        terms = np.unique(_terms(pa.array([row.text], pa.string()))[0])
        if len(terms):
            ids.append(row.item_id)
            found.append(terms)
            size += len(terms)
        if size >= _TERMS_PER_PASS:
            yield block()
            ids, found, size = [], [], 0
    if ids:
        yield block()


def _term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text its number of terms; and for each text and term of the vocabulary in it: text, term, occurrences."""
    hashes, first = _terms(texts)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    keys, counts = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
    return np.diff(first), keys // len(vocabulary), keys % len(vocabulary), counts


class _Collection(NamedTuple):
    """What the weights depend on: documents with terms, all their terms, and a weight per term of the vocabulary."""

    documents: int
    terms: int
    weights: np.ndarray


def _measure(docs: DataFrame, vocabulary: np.ndarray) -> _Collection:
    """Counts the collection in one pass. The driver gets one number per term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in chunks(batch):
                sizes, _, terms, _ = _term_counts(part.column("text"), vocabulary)
                holding += np.bincount(terms, minlength=len(vocabulary))
                documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(holding[held], [documents, total]))],
                                         names=["term", "n"])

    counts = dict(map(tuple, docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    documents, total = counts.pop(-1, 0) or 0, counts.pop(-2, 0) or 0
    holding = np.zeros(len(vocabulary))
    holding[list(counts)] = list(counts.values())
    return _Collection(documents, total, np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64))


def _companions(terms_of: list[np.ndarray], terms: int) -> list[np.ndarray]:
    """For each term, all terms of the queries that hold it."""
    holders: list[list[np.ndarray]] = [[] for _ in range(terms)]
    for query in terms_of:
        for term in query:
            holders[term].append(query)
    return [np.unique(np.concatenate(queries)) for queries in holders]


class _Shard:
    """An index of some documents: impacts by document and term, and posting lists in blocks of similar documents."""

    def __init__(self, impacts: np.ndarray, weights: np.ndarray, companions: list[np.ndarray]):
        # Similar documents fall on the same side of most random planes, so they are neighbours in this order.
        planes = np.random.default_rng(7).standard_normal((len(weights), 12)).astype(np.float32)
        sides = (impacts * weights.astype(np.float32)) @ planes
        code = (sides > np.median(sides, axis=0)) @ (1 << np.arange(12))
        self.order = np.argsort(code, kind="stable")
        self.impacts = impacts[self.order]
        self.weights = weights
        self.companions = companions
        self.greatest = self.impacts.max(axis=0).astype(np.int64) * weights
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _list(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with a term, where their blocks start, and the blocks' summaries."""
        if term not in self.blocks:
            docs = np.flatnonzero(self.impacts[:, term])
            starts = np.arange(0, len(docs), _BLOCK_DOCS)
            self.blocks[term] = docs, starts, np.maximum.reduceat(
                self.impacts[np.ix_(docs, self.companions[term])], starts, axis=0)
        return self.blocks[term]

    def best(self, terms: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least ``least`` among which are the ``count`` best for a query, ties included."""
        terms = terms[self.greatest[terms] > 0]
        terms = terms[np.argsort(-self.greatest[terms], kind="stable")]
        weights = self.weights[terms]
        # The most that a document can score if it has none of the terms before this one.
        rest = np.cumsum(self.greatest[terms][::-1])[::-1]
        scores = np.zeros(len(self.impacts), np.int64)
        for i, term in enumerate(terms):
            if rest[i] < least:
                break
            docs, starts, summaries = self._list(int(term))
            hopeful = summaries[:, np.searchsorted(self.companions[term], terms)].astype(np.int64) @ weights >= least
            docs = docs[np.repeat(hopeful, np.diff(np.append(starts, len(docs))))]
            docs = docs[scores[docs] == 0]
            scores[docs] = self.impacts[np.ix_(docs, terms)].astype(np.int64) @ weights
            if np.count_nonzero(scores >= least) >= count:
                least = max(least, int(np.partition(scores, -count)[-count]))
        found = np.flatnonzero(scores >= least)
        return self.order[found], scores[found]


def _search(docs: DataFrame, queries: _Queries, count: int) -> DataFrame:
    """(query, doc_id, score) of each task's best documents per query, ``query`` being its place in ``queries``."""
    vocabulary, terms_of = queries.vocabulary, queries.terms
    collection = _measure(docs, vocabulary)
    most_docs = max(64, min(_MOST_DOCS, _SHARD_CELLS // len(vocabulary)))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray]]:
        ids, impacts = [], np.zeros((most_docs, len(vocabulary)), np.int32)
        for batch in batches:
            for part in (piece for part in chunks(batch) for piece in
                         (part.slice(at, most_docs) for at in range(0, part.num_rows, most_docs))):
                if len(ids) + part.num_rows > most_docs:
                    yield ids, impacts[:len(ids)]
                    ids, impacts = [], np.zeros_like(impacts)
                sizes, rows, terms, times = _term_counts(part.column("text"), vocabulary)
                lengths = np.array([10 + 90 * size * collection.documents // max(collection.terms, 1) for size in sizes.tolist()])
                impacts[len(ids) + rows, terms] = 1_000_000_000 * times // (1000 * times + 8 * lengths[rows])
                ids += part.column("doc_id").to_pylist()
        if ids:
            yield ids, impacts[:len(ids)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in terms_of]
        companions = _companions(terms_of, len(vocabulary))
        for ids, impacts in shards(batches):
            shard = _Shard(impacts, collection.weights, companions)
            for query, terms in enumerate(terms_of):
                least = -best[query][-1][0] if len(best[query]) == count else 1
                places, scores = shard.best(terms, count, least)
                if len(places):
                    new = [(-score, ids[place] is None, ids[place] or 0) for place, score in zip(places.tolist(), scores.tolist())]
                    best[query] = sorted(best[query] + new)[:count]
        rows = [(query, None if unnamed else doc_id, -score) for query, found in enumerate(best) for score, unnamed, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 3,
                                         names=["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "query long, doc_id long, score long")


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``count`` best documents of ``docs`` (doc_id, text) for each row of ``items``
    (item_id, text), best first, equal scores by doc_id.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowered. A document's score sums, over
    the query's different terms, the term's rarity times its saturated share of the document, in whole numbers. Documents without
    any of the terms are never returned, so a query can have fewer than ``count`` rows, and one without terms has none. Null texts
    have no terms. Repeated documents are ranked each by itself, those without doc_id after equal ones; repeated items count once.
    An empty table on either side gives an empty result. Other columns are not used."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ranked = spark.createDataFrame([], f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id long, score long")
    for queries in _query_blocks(items):
        # Tasks' results are merged in groups first, so that no query's rows of all tasks meet in one place.
        found = _search(docs, queries, count).withColumn("part", F.spark_partition_id() % _MERGE_GROUPS)
        found = _first(_first(found, ["query", "part"], count), ["query"], count)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query long, item_id {dict(items.dtypes)['item_id']}")
        ranked = ranked.union(found.join(names, "query").select("item_id", "rank", "doc_id", "score").checkpoint())
    return ranked
