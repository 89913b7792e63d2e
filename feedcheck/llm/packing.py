"""Pack tokenised documents into fixed training windows by multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.encoding import json_encoder, slices

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
FILE_TYPES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


def near_equal(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items over ``windows`` so that their sums are nearly equal.

    Karmarkar-Karp: every item starts as a partial partition of its own; the two with the
    widest spread are merged again and again, the fullest windows of one with the emptiest
    of the other. Returns the item numbers of each window.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # Both run from full to empty; windows beyond a list's end are empty.
        shared = max(0, len(a) + len(b) - windows)
        alone = len(a) - shared
        merged = a[:alone] + b[: len(b) - shared]
        merged += [(x + y, p + q) for (x, p), (y, q) in zip(a[alone:], reversed(b[len(b) - shared :]), strict=True)]
        merged.sort(key=lambda w: -w[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, tie, merged))
    made = [items for _, items in heap[0][2]] if heap else []
    return made + [[] for _ in range(windows - len(made))]


def fill(pieces: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Windows holding all ``pieces`` (document, start, length), without padding.

    As many windows as can be full are balanced by differencing; what exceeds a window's
    capacity is cut off and fills the windows that fell short. Tokens beyond the last full
    window open further windows, whose lengths are powers of two.
    """
    total = sum(p[2] for p in pieces)
    full, rest = divmod(total, window)
    tail = []
    pieces = list(pieces)
    while rest:  # taken from the end, so at most one document is cut here
        doc, start, length = pieces.pop()
        take = min(rest, length)
        tail.append((doc, start + length - take, take))
        if take < length:
            pieces.append((doc, start, length - take))
        rest -= take
    spare, short = [], []
    for items in near_equal([p[2] for p in pieces], full) if full else []:
        chosen = [pieces[i] for i in items]
        excess = sum(p[2] for p in chosen) - window
        while excess > 0:
            chosen.sort(key=lambda p: p[2])
            doc, start, length = chosen.pop()
            cut = min(excess, length)
            spare.append((doc, start + length - cut, cut))
            if cut < length:
                chosen.append((doc, start, length - cut))
            excess -= cut
        if excess:
            short.append((chosen, -excess))
        else:
            yield chosen
    for chosen, room in short:
        _take(spare, chosen, room)
        yield chosen
    left = sum(p[2] for p in tail)
    while left:
        size, chosen = 1 << (left.bit_length() - 1), []
        _take(tail, chosen, size)
        yield chosen
        left -= size


def _take(source: list[tuple], target: list[tuple], room: int) -> None:
    """Move exactly ``room`` tokens from the end of ``source`` to ``target``."""
    while room:
        doc, start, length = source.pop()
        take = min(room, length)
        target.append((doc, start, take))
        if take < length:
            source.append((doc, start + take, length - take))
        room -= take


def pack(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2, balanced: int = 64) -> DataFrame:
    """Pack every document into windows of at most ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's tokens are
    its ids followed by ``end_id``, so null and empty texts hold one token. Each token lands
    in exactly one piece. Documents of a window or more give whole windows of their own
    first; the remainders of about ``balanced`` windows at a time are packed together. Each
    input partition is packed by its own task: nothing is shuffled, memory is bounded by a
    batch of windows and the longest text, and a lost task repeats the same windows.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that window and ``ids``
    (little-endian unsigned 32-bit). Equal rows are packed once each; an empty table gives
    no rows.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = json_encoder(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 32
        waiting, held = [], 0

        def rows(windows):
            nonlocal next_id
            out = []
            for pieces in windows:
                offset = 0
                for (doc_id, ids), start, length in pieces:
                    out.append((doc_id, start, length, len(ids) // 4, next_id, offset, ids[4 * start : 4 * (start + length)]))
                    offset += length
                next_id += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), FILE_TYPES.types, strict=True)], schema=FILE_TYPES)

        for batch in batches:
            for doc_ids, texts in slices([batch.column(0).to_pylist(), batch.column(1).to_pylist()], 1):
                whole = []
                for doc_id, ids in zip(doc_ids, encode(texts), strict=True):
                    doc, n = (doc_id, ids + end), len(ids) // 4 + 1
                    cut = n - n % window
                    whole += [[(doc, at, window)] for at in range(0, cut, window)]
                    if n > cut:
                        waiting.append((doc, cut, n - cut))
                        held += n - cut
                    if held >= balanced * window:
                        doc, start, length = waiting.pop()
                        over = held - balanced * window
                        waiting.append((doc, start, length - over))
                        yield rows(fill(waiting, window))
                        waiting, held = [(doc, start + length - over, over)] if over else [], over
                if whole:
                    yield rows(whole)
        if held:
            yield rows(fill(waiting, window))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)
