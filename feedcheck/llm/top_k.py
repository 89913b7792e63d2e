"""Exact top-k inner products with a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcheck.runtime import materialize

BLOCK_ROWS = 2048
BLOCK_QUERIES = 256
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids in ascending order and their vectors, at most ``size`` at a time, by dimension."""
    waiting: dict[int, list] = {}
    for batch in batches:
        for key, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            rows = waiting.setdefault(len(vector), [])
            rows.append((key, vector.values.to_numpy(zero_copy_only=False)))
            if len(rows) == size:
                yield _sorted(waiting.pop(len(vector)))
    for rows in waiting.values():
        yield _sorted(rows)


def _sorted(rows: list) -> tuple[np.ndarray, np.ndarray]:
    ids = np.array([r[0] for r in rows], np.int64)
    order = np.argsort(ids, kind="stable")
    return ids[order], np.stack([r[1] for r in rows])[order]


def build_index(vectors: DataFrame) -> DataFrame:
    """Bit slices of all vectors ``(id long, values array<long>)``, block by block.

    A block holds up to 2,048 rows. For each dimension and each binary digit of the values
    (above the block's least value) it has one bitmap with a bit per row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for ids, values in _blocks(batches, BLOCK_ROWS):
            low = int(values.min())
            above = (values - low).astype(np.uint64)
            digits = max(1, int(above.max()).bit_length())
            padded = np.zeros((-(-len(ids) // 64) * 64, values.shape[1]), np.uint64)
            padded[: len(ids)] = above
            planes = (padded.T[:, None, :] >> np.arange(digits, dtype=np.uint64)[None, :, None]) & np.uint64(1)
            slices = np.packbits(planes.astype(np.uint8), axis=2, bitorder="little")
            row = (number, values.shape[1], low, digits, ids.tobytes(), slices.tobytes())
            yield pa.RecordBatch.from_pylist([dict(zip(("block", "dims", "low", "digits", "ids", "slices"), row, strict=True))])
            number += 1

    return vectors.mapInArrow(run, "block long, dims long, low long, digits long, ids binary, slices binary")


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, values in _blocks(batches, BLOCK_QUERIES):
        yield pa.RecordBatch.from_pylist([{"dims": values.shape[1], "query_ids": ids.tobytes(), "weights": values.astype(np.int64).tobytes()}])


def sum_slices(slices: np.ndarray, weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Weighted sums of bit-sliced columns, again as slices, for many queries at once.

    ``slices`` is (dimension, digit, word), ``weights`` (query, dimension). A negative weight
    takes the complement of its column. Returns the sums' slices, least digit first, each
    (query, word), and what to add to every sum of a query.
    """
    size = np.abs(weights).astype(np.uint64)
    flip = np.where(weights < 0, FULL, np.uint64(0))
    columns: list[list[np.ndarray]] = [[] for _ in range(64)]

    def add(bitmap: np.ndarray, place: int) -> None:
        column = columns[place]
        column.append(bitmap)
        while len(column) == 3:  # a full adder over three bitmaps of one weight
            a, b, c = column
            either = a ^ b
            columns[place] = [either ^ c]
            carry = (a & b) | (either & c)
            place += 1
            column = columns[place]
            column.append(carry)

    for d in range(slices.shape[0]):
        turned = [one[None, :] ^ flip[:, d, None] for one in slices[d]]
        for digit in range(int(size[:, d].max()).bit_length()):
            chosen = np.uint64(0) - ((size[:, d, None] >> np.uint64(digit)) & np.uint64(1))
            for i, bitmap in enumerate(turned):
                add(bitmap & chosen, digit + i)
    none = np.zeros((len(weights), slices.shape[2]), np.uint64)
    sums, carry = [], none
    for column in columns:
        a, b = (column + [none, none])[:2]
        either = a ^ b
        sums.append(either ^ carry)
        carry = (a & b) | (either & carry)
    while len(sums) > 1 and not sums[-1].any():
        sums.pop()
    negative = np.where(weights < 0, weights, 0).sum(1)
    return sums, negative * ((1 << slices.shape[1]) - 1)


def select_top(sums: list[np.ndarray], candidates: np.ndarray, k: int) -> np.ndarray:
    """Bits of each query's ``k`` highest rows, ties to the lowest row.

    From the highest slice down, rows with the bit set are taken while they fit; if there are
    too many, only they stay candidates. The rows left at the end tie at the boundary.
    """
    chosen, open_rows = np.zeros_like(candidates), candidates
    for slice_ in reversed(sums):
        having = open_rows & slice_
        fits = (np.bitwise_count(chosen | having).sum(1) <= k)[:, None]
        chosen = np.where(fits, chosen | having, chosen)
        open_rows = np.where(fits, open_rows & ~slice_, having)
    taken = np.unpackbits(chosen.view(np.uint8), axis=1, bitorder="little")
    tied = np.unpackbits(open_rows.view(np.uint8), axis=1, bitorder="little")
    room = k - taken.sum(1, dtype=np.int64)
    return (taken | (tied & (np.cumsum(tied, axis=1, dtype=np.int64) <= room[:, None]))).astype(bool)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` rows with the highest inner product, except the query's own row.

    Both tables are ``(id long, values array<long>)``; vectors of different length are not
    compared. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and fewer rows come back if there are fewer. Every index block meets
    every block of queries in a task of its own, which returns at most ``k`` rows per query.
    """
    index = materialize(build_index(vectors), "slices")
    blocks = queries.mapInArrow(_query_blocks, "dims long, query_ids binary, weights binary")
    blocks = materialize(blocks, "queries")
    tasks = max(1, min(index.count() * 2, 8 * vectors.sparkSession.sparkContext.defaultParallelism))
    copies = index.select("block", "dims").join(blocks, "dims")
    pairs = copies.repartition(tasks, "block").join(index.drop("dims").repartition(tasks, "block"), "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, asked = np.frombuffer(at["ids"], np.int64), np.frombuffer(at["query_ids"], np.int64)
                slices = np.frombuffer(at["slices"], np.uint64).reshape(at["dims"], at["digits"], -1)
                weights = np.frombuffer(at["weights"], np.int64).reshape(len(asked), -1)
                sums, constant = sum_slices(slices, weights)
                rows = np.zeros((len(asked), slices.shape[2] * 64), np.uint8)
                rows[:, : len(ids)] = ids[None, :] != asked[:, None]
                candidates = np.packbits(rows, axis=1, bitorder="little").view(np.uint64)
                query, found = np.nonzero(select_top(sums, candidates, k))
                score = constant[query] + at["low"] * weights.sum(1)[query]
                for place, slice_ in enumerate(sums):
                    bit = (slice_[query, found // 64] >> (found % 64).astype(np.uint64)) & np.uint64(1)
                    score = score + (bit.astype(np.int64) << place)
                yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(ids[found]), pa.array(score)], names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, key: str, values: str, steps: int = 256) -> DataFrame:
    """``(id, values)`` with each component as ``floor(steps * x)``.

    Vectors that are null or empty, or hold a null or non-finite component, are left out.
    """
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & (F.size(values) > 0) & fine)
    return rows.select(F.col(key).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x.cast("double") * steps)).alias("values"))
