"""Token files made of independent zstandard frames, and their index.

A shard is a series of zstandard frames, each holding the ids of whole documents, followed
by the seek table of the zstandard seekable format: a skippable frame with every frame's
compressed size, plain size and checksum (the low 32 bits of XXH64 of the plain bytes).
Readers seek to the frames of the documents they want and decompress nothing else.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.llm.encoding import json_encoder, slices

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = pa.schema([
    ("doc_id", pa.int64()), ("shard", pa.string()), ("frame", pa.int64()), ("frame_start", pa.int64()),
    ("shard_start", pa.int64()), ("n_tokens", pa.int64()),
])


class FrameWriter:
    """Writes frames to ``sink`` and closes them with a seek table."""

    def __init__(self, sink, level: int = 3):
        self.sink = sink
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.table: list[bytes] = []

    def frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.table.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.sink.write(packed)

    def close(self) -> None:
        size = 12 * len(self.table) + 9
        footer = struct.pack("<IBI", len(self.table), 0x80, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, size) + b"".join(self.table) + footer)


class FrameReader:
    """Reads single frames of a shard by number and verifies their checksums."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        source.seek(end - 9 - 12 * count)
        self.table = np.frombuffer(source.read(12 * count), "<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])

    def frame(self, number: int) -> bytes:
        packed, plain, checksum = map(int, self.table[number])
        self.source.seek(int(self.starts[number]))
        data = zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=max(plain, 1))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return data


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, frame_bytes: int = 1 << 20) -> DataFrame:
    """Encode every text and write shards in ascending ``doc_id`` order; return their index.

    ``docs`` has unique ``doc_id`` and ``text``; null texts count as empty and other columns
    are ignored. Each document's ids end with ``end_id``. Shards hold consecutive ranges of
    documents, one per task. A task writes under a name of its own and renames the finished
    file, so a repeated task replaces the same shard by equal bytes. Frames close at
    ``frame_bytes``; a longer document has a frame to itself. ``folder`` must be visible to
    all executors. The index, stored as Parquet in it, has one row per document with its
    shard, frame, position in both and token count. An empty table gives an empty index.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = json_encoder(tokenizer_file)
        name = f"tokens-{TaskContext.get().partitionId():06d}.zst"
        store, root = fs.FileSystem.from_uri(folder)
        writer = sink = None
        temporary = f"{root}/{name}.{uuid.uuid4().hex}"
        frame, frame_size, number, written = [], 0, 0, 0
        for batch in batches:
            if writer is None and batch.num_rows:
                sink = store.open_output_stream(temporary)
                writer = FrameWriter(sink)
            for doc_ids, texts in slices([batch.column(0).to_pylist(), batch.column(1).to_pylist()], 1):
                index = []
                for doc_id, ids in zip(doc_ids, encode(texts), strict=True):
                    ids += end
                    if frame and frame_size + len(ids) > frame_bytes:
                        writer.frame(b"".join(frame))
                        frame, frame_size, number = [], 0, number + 1
                    index.append((doc_id, name, number, frame_size // 4, written, len(ids) // 4))
                    frame.append(ids)
                    frame_size += len(ids)
                    written += len(ids) // 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index, strict=True), INDEX.types, strict=True)], schema=INDEX)
        if writer:
            writer.frame(b"".join(frame))
            writer.close()
            sink.close()
            store.move(temporary, f"{root}/{name}")

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, shard string, frame long, frame_start long, shard_start long, n_tokens long"
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """Ids of the documents in ``index`` (rows of a shard index, all or some of them).

    Returns the index columns and ``ids`` (little-endian unsigned 32-bit). Only the frames
    that hold these documents are read and checked.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        at, reader, data = (None, None), None, b""
        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("shard", "frame", "frame_start", "n_tokens")]
            for first in range(0, batch.num_rows, 500):
                ids = []
                for shard, frame, start, n in zip(*(c[first : first + 500] for c in columns), strict=True):
                    if shard != at[0]:
                        reader = FrameReader(store.open_input_file(f"{root}/{shard}"))
                    if (shard, frame) != at:
                        at, data = (shard, frame), reader.frame(frame)
                    ids.append(data[4 * start : 4 * (start + n)])
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"])

    return index.mapInArrow(run, ", ".join(f"`{n}` {t}" for n, t in index.dtypes) + ", ids binary")


def with_corpus_start(index: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before each one, over all shards."""
    shards = index.groupBy("shard").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shards_before"))
    return index.join(offsets, "shard").withColumn("start", F.col("shards_before") + F.col("shard_start")).drop("shards_before")
