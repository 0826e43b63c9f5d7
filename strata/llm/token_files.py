"""Token-id files: whole documents as Huffman-coded ids, in ascending order of doc_id.

A file starts with ``MAGIC``, the position of its first id in the corpus, and the code lengths of all ids that
the corpus uses. Segments follow, each with its documents' doc_ids and lengths, the bit offset of every
block of ``BLOCK`` ids, and the coded ids. The code comes from the counts of ids over the whole corpus, so every file
has the same one and can be read alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.files import create, open_file, output_folder
from strata.llm.huffman import Codebook
from strata.llm.text import chunks
from strata.llm.tokens import encoder
from strata.session import new_run_folder

MAGIC = b"IDHUFF1\n"
BLOCK = 1024
SEGMENT_IDS = 1 << 21
FILE_IDS = 1 << 27
NO_DOC_ID = -(1 << 63)

_HEADER = struct.Struct("<QII")
_SEGMENT = struct.Struct("<QQQ")


class _Writer:
    """One file. Documents are kept until a segment is full."""

    def __init__(self, folder: str, start: int, codebook: Codebook):
        self.start, self.ids, self.documents = start, 0, 0
        self._codebook, self._waiting, self._size = codebook, [], 0
        self.path, self._stream = create(folder, f"ids-{start:020d}", ".huff")
        table = zlib.compress(codebook.symbols.tobytes() + codebook.lengths.tobytes())
        self._stream.write(MAGIC + _HEADER.pack(start, len(codebook.symbols), len(table)) + table)

    def add(self, doc_id: int, ids: bytes) -> None:
        self._waiting.append((doc_id, ids))
        self._size += len(ids) // 4
        if self._size >= SEGMENT_IDS:
            self._write_segment()

    def _write_segment(self) -> None:
        ids = np.frombuffer(b"".join(x for _, x in self._waiting), "<u4")
        data, offsets = self._codebook.encode(ids, BLOCK)
        doc_ids = np.array([NO_DOC_ID if d is None else d for d, _ in self._waiting], "<i8")
        lengths = np.array([len(x) // 4 for _, x in self._waiting], "<u8")
        self._stream.write(_SEGMENT.pack(len(doc_ids), len(ids), len(data)))
        for part in (doc_ids.tobytes(), lengths.tobytes(), offsets.astype("<u8").tobytes(), data):
            self._stream.write(part)
        self.ids, self.documents = self.ids + len(ids), self.documents + len(doc_ids)
        self._waiting, self._size = [], 0

    def close(self) -> tuple[str, int, int, int]:
        if self._waiting:
            self._write_segment()
        self._stream.close()
        return self.path, self.start, self.documents, self.ids


def read_token_file(stream: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per segment the doc_ids, their starts in the corpus, their lengths, and all ids one after another."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token-id file")
    start, symbols, size = _HEADER.unpack(stream.read(_HEADER.size))
    table = zlib.decompress(stream.read(size))
    codebook = Codebook(np.frombuffer(table[:4 * symbols], "<u4"), np.frombuffer(table[4 * symbols:], np.uint8))
    while head := stream.read(_SEGMENT.size):
        documents, count, size = _SEGMENT.unpack(head)
        doc_ids = np.frombuffer(stream.read(8 * documents), "<i8")
        lengths = np.frombuffer(stream.read(8 * documents), "<u8").astype(np.int64)
        offsets = np.frombuffer(stream.read(8 * -(-count // BLOCK)), "<u8")
        ids = codebook.decode(stream.read(size), count, offsets, BLOCK)
        yield doc_ids, start + np.cumsum(lengths) - lengths, lengths, ids
        start += count


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Documents in order with their ids; ``before`` counts the ids of the same part that precede them.

    Each part ends with a row whose ``before`` is -1. Its ``ids`` are the different ids of the part, then how often each occurs."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for some in chunks(batch):
                ids = [encode(text or "") + end for text in some.column("text").to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part)), pa.array(before + np.cumsum(sizes) - sizes),
                     some.column("doc_id"), pa.array(sizes), pa.array(ids, pa.binary())],
                    ["part", "before", "doc_id", "n_tokens", "ids"])
                before += int(sizes.sum())
                new = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
                new[:len(counts)] += counts
                counts = new
        used = np.flatnonzero(counts)
        table = np.concatenate([used, counts[used]]).astype("<i8").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([-1]), pa.array([None], pa.int64()), pa.array([0]),
                                          pa.array([table], pa.binary())], ["part", "before", "doc_id", "n_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(run, "part long, before long, doc_id long, n_tokens long, ids binary"))


def _codebook(id_counts: DataFrame) -> Codebook:
    """The code for how often each id occurs in the whole corpus, from the counts of all parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in batch.column("ids").to_pylist():
                used, counts = np.frombuffer(table, "<i8").reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts)], ["id", "n"])

    found = id_counts.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return Codebook.from_counts(found["id"].to_numpy(np.int64), found["n"].to_numpy(np.int64))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Writes every row of ``docs`` (doc_id, text) and returns the files: path, start, documents, ids.

    Each whole text is encoded and ``end_id`` appended; a null text counts as empty. Rows without a doc_id come first. Rows that repeat a doc_id are kept,
    in the order of their texts. ``folder`` is a URI, by default a new folder in the shared storage. An
    empty table writes no file."""
    spark = docs.sparkSession
    folder = folder or output_folder(spark, "token-files")
    staged = new_run_folder(spark, "token-ids")
    _encoded(docs, tokenizer, end_id).write.parquet(staged)
    encoded = spark.read.parquet(staged).where("before >= 0")
    codebook = _codebook(spark.read.parquet(staged).where("before < 0"))
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("n")).orderBy("part").collect()
    base, position = {}, 0
    for part, count in totals:
        base[part], position = position, position + count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for some in chunks(batch, "ids"):
                for part, before, doc_id, ids in zip(*(some.column(c).to_pylist() for c in
                                                       ("part", "before", "doc_id", "ids"))):
                    start = base[part] + before
                    if writer is None or start != following or start - writer.start >= FILE_IDS:
                        if writer:
                            done.append(writer.close())
                        writer = _Writer(folder, start, codebook)
                    writer.add(doc_id, ids)
                    following = start + len(ids) // 4
        if writer:
            done.append(writer.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "start", "documents", "ids"])

    files = encoded.select("part", "before", "doc_id", "ids").mapInArrow(
        run, "path string, start long, documents long, ids long")
    listed = new_run_folder(spark, "token-file-list")
    files.write.parquet(listed)
    return spark.read.parquet(listed)


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files in column ``path``: doc_id, start (all ids before it in the corpus), n_tokens, ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as stream:
                    for doc_ids, starts, lengths, ids in read_token_file(stream):
                        ends = np.append(0, np.cumsum(lengths)) * 4
                        data = pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), len(doc_ids), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=doc_ids == NO_DOC_ID), pa.array(starts), pa.array(lengths), data.cast(pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])

    tasks = max(1, min(files.count(), files.sparkSession.sparkContext.defaultParallelism * 4))
    return files.select("path").repartition(tasks).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
