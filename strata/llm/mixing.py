"""Mixes sources to target weights in fixed-length blocks.

The words of each source are laid end to end and cut into blocks. A source fills as many slots of the mixture as
its target asks for. The composition of every output shard is a multinomial draw from what the sources still
have to give, so shards differ as random samples do while the totals come out exactly. A source's slots go through a
pseudorandom permutation of its blocks, anew for each round over them: no block is used a second time before all
were used once, and blocks are found by their number, without shuffling or sorting any text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import SPACES, chunks, mix, text_bytes, word_starts
from strata.session import ensure_checkpoint_dir

#: Blocks that a source has at least, if it has as many words.
_LEAST_BLOCKS = 4096


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (1, 2, 3),
                   most_repeats: float = 3.0) -> dict[str | None, float]:
    """How much each source should give, so that all together give the sum of ``sizes``.

    ``weights`` go to the sources in code-point order, null last, and repeat. A target stops at ``most_repeats`` times the
    source's size; what is above is shared again by weight among the others until no target is above."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    total, targets = sum(sizes.values()), {}
    while True:
        open_names = [name for name in names if name not in targets]
        left, shares = total - sum(targets.values()), sum(weight[name] for name in open_names)
        above = [name for name in open_names if left * weight[name] / shares > most_repeats * sizes[name]]
        if not above:
            return targets | {name: left * weight[name] / shares for name in open_names}
        targets |= {name: most_repeats * sizes[name] for name in above}


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``, puts ``index``.

    A four-round Feistel network over the next even power of two, applied again while the result is outside."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right ^ mix(k + np.uint64(turn))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def draw_shards(quotas: np.ndarray, shard_slots: int, seed: int, begin: int = 0,
                end: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The output shards from ``begin`` to before ``end``: number, slots of each source, and slots of each source in all earlier
    shards. The slots of all shards add up to ``quotas``.

    The quotas are halved between the shards again and again, each time by a multinomial draw from what is left. Every draw
    depends on its place only, so any task finds its shards without the others."""
    shards = -(-int(quotas.sum()) // shard_slots)
    end = shards if end is None else min(end, shards)

    def split(low: int, high: int, slots: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if high <= begin or low >= end:
            return
        if high - low == 1:
            yield low, slots, before
            return
        middle = (low + high) // 2
        random, half, left = np.random.default_rng([seed, low, high]), np.zeros_like(slots), slots.copy()
        while (missing := (middle - low) * shard_slots - int(half.sum())) > 0:
            new = np.minimum(random.multinomial(missing, left / left.sum()), left)
            half, left = half + new, left - new
        yield from split(low, middle, half, before)
        yield from split(middle, high, left, before + half)

    yield from split(0, shards, quotas.astype(np.int64), np.zeros(len(quotas), np.int64))


@dataclass(frozen=True)
class Mixture:
    """``documents``: every row with size, source_id, position (the words of its source before it) and its source's block_words.
    ``slots``: shard, source_id, block: the blocks of each shard of the mixture. ``sources``: source_id, source,
    source_size, target, block_words."""

    documents: DataFrame
    slots: DataFrame
    sources: DataFrame


def _sized(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                _, first = word_starts(*text_bytes(part.column("text")), SPACES)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array(np.diff(first))], ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        run, "doc_id long, source string, size long")


def plan_mixture(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3.0, block_words: int = 64,
                 shard_slots: int = 65536, chunk_documents: int = 20000, seed: int = 1) -> Mixture:
    """Plans the mixture of every row of ``docs`` (doc_id, source, text); see :func:`source_targets`.

    Blocks have ``block_words`` words, in small sources fewer: a source has a block for every word or some thousand blocks, so
    that whole blocks come near any target.

    Sizes are words, null texts have none. Within a source, documents follow a hash of their
    doc_id, in chunks that are summed separately, so a source may hold most of the corpus. The same rows
    and seed give the same mixture. The driver holds a few numbers per source. An empty table gives an empty mixture."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = _sized(docs).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = source_targets(sizes, weights, most_repeats) if sum(sizes.values()) else dict.fromkeys(sizes, 0.0)
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    lengths = [min(block_words, max(1, sizes[name] // _LEAST_BLOCKS)) for name in names]
    blocks = np.array([-(-sizes[name] // length) for name, length in zip(names, lengths)], np.int64)
    quotas = np.array([round(targets[name] / max(1, sizes[name]) * n) for name, n in zip(names, blocks)], np.int64)
    sources = spark.createDataFrame([(k, name, sizes[name], float(targets[name]), lengths[k]) for k, name in enumerate(names)],
                                    "source_id int, source string, source_size long, target double, block_words int")

    parts = max(1, -(-sum(r["rows"] for r in totals) // chunk_documents))
    named = (sized.join(sources.select("source_id", F.col("source").alias("name"), "block_words"), F.col("source").eqNullSafe(F.col("name")))
             .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(parts))))
    chunk_sums = named.groupBy("source_id", "chunk").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_sums.select("source_id", "chunk", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    before = (Window.partitionBy("source_id", "chunk").orderBy("doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    documents = (named.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
                 .join(offsets, ["source_id", "chunk"])
                 .select("doc_id", "source_id", "size", (F.col("base") + F.col("inside")).alias("position"), "block_words")
                 .checkpoint())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = batch.column("id").to_numpy()
            for shard, counts, before in draw_shards(quotas, shard_slots, seed, int(numbers[0]), int(numbers[-1]) + 1):
                for source in np.flatnonzero(counts).tolist():
                    count = int(counts[source])
                    slot = np.arange(before[source], before[source] + count)
                    size = np.full(count, blocks[source])
                    key = mix((slot // size).astype(np.uint64) + mix(np.uint64([seed, source]))[0]
                              + mix(np.uint64([source + 1]))[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(count, shard, np.int64)), pa.array(np.full(count, source, np.int32)),
                         pa.array(permute(slot % size, size, key))], ["shard", "source_id", "block"])

    # The ids of a range come in order, so each batch of them is one stretch of shards.
    slots = spark.range(-(-int(quotas.sum()) // shard_slots)).mapInArrow(place, "shard long, source_id int, block long")
    return Mixture(documents, slots, sources)


def _block_uses(mixture: Mixture) -> DataFrame:
    """How often the mixture takes each block.

    The slots grow with the corpus but come from a short range of shards, so Spark takes them for small. The hint keeps it from
    sending all of them through the driver to every executor."""
    return mixture.slots.groupBy("source_id", "block").agg(F.count("*").alias("times")).hint("merge")


def words_taken(mixture: Mixture) -> DataFrame:
    """Per document: doc_id, size, source, source_size, target (its source's), taken (its words in the mixture, repeats counted)."""
    length = F.col("block_words")
    key = ["source_id", "position", "size", "doc_id"]
    pieces = mixture.documents.where("size > 0").select(*key, "block_words", F.explode(F.sequence(
        F.floor(F.col("position") / length), F.floor((F.col("position") + F.col("size") - 1) / length))).alias("block"))
    inside = (F.least(F.col("position") + F.col("size"), (F.col("block") + 1) * length)
              - F.greatest("position", F.col("block") * length))
    taken = (pieces.join(_block_uses(mixture), ["source_id", "block"], "left").groupBy(*key)
             .agg(F.coalesce(F.sum(inside * F.col("times")), F.lit(0)).alias("taken")))
    empty = mixture.documents.where("size = 0").select(*key, F.lit(0).cast("long").alias("taken"))
    return taken.union(empty).join(mixture.sources, "source_id").select(
        "doc_id", "size", "source", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The rows of ``docs`` in the mixture's proportions: a document comes whole, as often as the block with its first word.

    Rows without words are left out. Rows that repeat a doc_id share what their ids were given."""
    times = (mixture.documents.where("size > 0").withColumn("block", F.floor(F.col("position") / F.col("block_words")))
             .join(_block_uses(mixture), ["source_id", "block"]).groupBy("doc_id").agg(F.max("times").cast("int").alias("mix_times")))
    names = [F.col(f"d.`{name}`") for name in docs.columns]
    return (docs.alias("d").join(times.withColumnRenamed("doc_id", "mix_id").alias("m"),
                                 F.col("d.doc_id").cast("long") == F.col("m.mix_id"))
            .select(*names, F.explode(F.array_repeat(F.lit(0), F.col("m.mix_times"))).alias("mix_copy")).drop("mix_copy"))
