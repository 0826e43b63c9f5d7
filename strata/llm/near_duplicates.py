"""Near-duplicate documents: sketches, banding, then exact comparison of full shingle sets.

The steps, each a distributed job over all documents:

1. Every text becomes a set of word shingles and a sketch of it
   (:mod:`strata.llm.sketches`), cut into bands.
2. Documents with equal sets are one node from here on, so thousands of exact
   copies cost one row.
3. Nodes that share a band are candidates. In each such bucket all nodes are
   compared with its most central one, not with each other: a bucket of n
   nodes gives n pairs.
4. Nodes that are still in different components but share a bucket are compared
   by bitmaps that rule out most pairs without error, and in full if these
   leave it open. So no link is lost to step 3.

Two sets with a similarity of 0.8 share no band with a probability of 5e-6 at the
default 40 bands of 6 coordinates; more similar ones still less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.sketches import band_keys, sketch_sets
from strata.llm.text import chunks, columns_ddl, shingle_sets
from strata.operators.components import connected_components
from strata.session import ensure_checkpoint_dir

PARITY_BITS = 2048


def _sketched(docs: DataFrame, width: int, bands: int, rows: int, carried: Sequence[str]) -> DataFrame:
    """doc_id, the ``carried`` columns, n_shingles, set_key (a digest of the set, null if empty), bands."""
    names = ["doc_id", *carried]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *carried, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = list(shingle_sets(part.column("text"), width))
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                keys = np.zeros((len(sets), bands), np.uint64)
                keys[full] = band_keys(sketch_sets([sets[i] for i in full], bands * rows), bands)
                digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32),
                                                 pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, names), pa.array(sizes), pa.array(digests, pa.binary()), lists],
                    [*names, "n_shingles", "set_key", "bands"])

    return texts.mapInArrow(
        run, f"{columns_ddl(texts.select(names))}, n_shingles long, set_key binary, bands array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles, parity) of the documents named by ``ids``, from their whole texts.

    ``parity`` is a bitmap in which every shingle flips one bit. Two bitmaps differ in at most as many bits as the sets
    differ in shingles, so they rule pairs out without error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = list(shingle_sets(part.column("text"), width))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = np.concatenate(sets)
                maps = [np.packbits(np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
                                    % 2 == 1).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64))),
                     pa.array(maps, pa.binary())], ["id", "shingles", "parity"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return chosen.mapInArrow(run, "id long, shingles array<long>, parity binary")


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return (both.select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("total"))
            .where(f"100 * common >= {percent} * (total - common)").select("a", "b"))


def _possible(members: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (band, key, id, n, label, parity) in one bucket with other labels that may be links.

    Bitmaps are compared within tasks, so only likely links become rows. A bucket of more than ``block_rows`` members is
    dealt into blocks, and each pair of blocks is compared by a task of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["band", "key", "low", "high"]
        waiting: list[pa.RecordBatch] = []

        def pairs(table: pa.Table) -> pa.RecordBatch:
            group = np.column_stack([table.column(name).to_numpy() for name in names])
            edges = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
            ids, labels, sizes = (table.column(name).to_numpy() for name in ("id", "label", "n"))
            maps = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.uint64).reshape(len(ids), -1)
            found = [np.zeros((0, 2), np.int64)]
            for start, end in zip([0, *edges], [*edges, len(ids)]):
                common = np.unique(labels[start:end], return_counts=True)
                largest = common[0][np.argmax(common[1])]
                for row in range(start, end):
                    if labels[row] == largest:
                        continue
                    other = start + np.flatnonzero(labels[start:end] != labels[row])
                    differ = np.bitwise_count(maps[other] ^ maps[row]).sum(axis=1, dtype=np.int64)
                    like = other[(100 + percent) * differ <= (100 - percent) * (sizes[other] + sizes[row])]
                    found.append(np.column_stack([np.minimum(ids[like], ids[row]), np.maximum(ids[like], ids[row])]))
            unique = np.unique(np.concatenate(found), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(unique[:, 0]), pa.array(unique[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            tail = [batch.column(name)[-1].as_py() for name in names]
            same = np.all([batch.column(name).to_numpy() == value for name, value in zip(names, tail)], axis=0)
            cut = int(np.argmax(same))
            if cut or waiting and [waiting[-1].column(name)[-1].as_py() for name in names] != tail:
                yield pairs(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield pairs(pa.Table.from_batches(waiting))

    sizes = members.groupBy("band", "key").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (members.join(sizes, ["band", "key"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "id", "n", "label", "parity"))
    return (dealt.repartition("band", "key", "low", "high").sortWithinPartitions("band", "key", "low", "high")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          bands: int = 40, band_rows: int = 6, carried: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the columns named in ``carried``, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``percent`` / 100. ``component_id`` is the smallest doc_id that links
    lead to, and ``kept`` marks the document that bears it. Null, empty and
    blank texts have no shingles and are linked with nothing. Rows that
    repeat a doc_id count as one document with several texts. Other columns are
    ignored; an empty table gives an empty result."""
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = _sketched(docs, shingle_words, bands, band_rows, carried).checkpoint()
    nodes = (sketched.where("set_key is not null").groupBy("set_key")
             .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    placed = nodes.select("id", "n", F.posexplode("bands").alias("band", "key"))
    shared = (placed.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1"))
    members = placed.join(shared, ["band", "key"]).checkpoint()

    sets = _sets_of(docs, members.select("id").distinct(), shingle_words).checkpoint()
    central = members.groupBy("id").agg(F.sum("members").alias("weight"))
    ranked = members.join(central, "id")
    hubs = (ranked.groupBy("band", "key")
            .agg(F.max(F.struct("weight", -F.col("id"), "n")).alias("hub"))
            .select("band", "key", (-F.col("hub.col2")).alias("b"), F.col("hub.n").alias("hub_n")))
    similar_size = "100 * least(n, hub_n) >= {0} * greatest(n, hub_n)".format(percent)
    first = (members.join(hubs, ["band", "key"]).where("id <> b").where(similar_size)
             .select(F.col("id").alias("a"), "b").distinct().checkpoint())
    links = _confirmed(sets, first, percent).checkpoint()
    labels = connected_components(links)

    labelled = (members.join(labels, "id", "left")
                .select("band", "key", "id", "n", F.coalesce("component", "id").alias("label")).checkpoint())
    split = (labelled.groupBy("band", "key").agg(F.min("label").alias("least"), F.max("label").alias("most"))
             .where("least < most").select("band", "key"))
    rest = labelled.join(split, ["band", "key"]).join(sets.select("id", "parity"), "id")
    likely = _possible(rest, percent, block_rows=4096)
    tried = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _confirmed(sets, likely.join(tried, ["a", "b"], "left_anti").checkpoint(), percent)
    labels = connected_components(links.union(more))

    grouped = nodes.select("set_key", "id").join(labels, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    found = (sketched.select("doc_id", *carried, "n_shingles", "set_key").join(grouped, "set_key", "left")
             .select("doc_id", *carried, "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
