"""Ranked lexical search by scanning texts: one automaton finds the terms of all queries at once.

No index of the documents is kept. They are scanned twice: once to count in how many of them
each term occurs, once to score them against every query. Tasks return only counts and their
best rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_CHARS = 16_000_000  # text of the queries answered by one automaton
MERGED_TASKS = 256  # tasks whose best rows are merged at once

# Letters, digits and all beyond ASCII form terms; A-Z count as lower case, the rest separates.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def _plain(text: bytes) -> bytes:
    """Terms between single or repeated spaces, with a space at both ends."""
    return b" " + text.translate(_TERM_BYTES) + b" "


def _n_terms(plain: bytes) -> int:
    spaces = np.frombuffer(plain, np.uint8) == 32
    return int(np.count_nonzero(spaces[:-1] & ~spaces[1:]))


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds whole terms: the spaces around them are part of what is matched."""
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term} ", number)
    found.make_automaton()
    return found


def _scanned(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[tuple[int | None, int, Counter]]:
    """Per document with terms: its id, how many terms it has, and the counts of the given ones."""
    automaton = _automaton(terms)
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).cast(pa.binary())
        for doc_id, text in zip(ids, texts, strict=True):
            plain = _plain(text.as_py() or b"")
            if n := _n_terms(plain):
                hits = automaton.iter(plain.decode("utf-8", "replace")) if terms else ()
                yield doc_id.as_py(), n, Counter(number for _, number in hits)


def _statistics(docs: DataFrame, terms: list[str]) -> tuple[int, int, list[int]]:
    """Documents with terms, all their terms, and per given term the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(terms) + 2, np.int64)
        for _, n, counts in _scanned(batches, terms):
            holders[list(counts)] += 1
            holders[-2:] += (1, n)
        at = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(holders[at])], names=["at", "n"])

    counted = docs.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    found = dict(counted.collect())  # at most one row per term of the queries
    return found.get(len(terms), 0), found.get(len(terms) + 1, 0), [found.get(i, 0) for i in range(len(terms))]


class _Best:
    """The ``k`` highest scores per query seen so far, equal ones by ascending id."""

    def __init__(self, n_queries: int, k: int):
        self.n_queries, self.k = n_queries, k
        self.kept = np.empty((3, 0), np.int64)
        self.new: list[np.ndarray] = []
        self.size = 0
        self.floor = np.zeros(n_queries, np.int64)  # scores below can no longer enter

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        at = np.flatnonzero((scores > 0) & (scores >= self.floor))
        self.new.append(np.stack([at, scores[at], np.full(len(at), doc_id)]))
        self.size += len(at)
        if self.size > 4 * self.k * self.n_queries + 10_000:
            self.rows()

    def rows(self) -> np.ndarray:
        query, score, doc_id = np.concatenate([self.kept, *self.new], axis=1)
        order = np.lexsort((doc_id, -score, query))
        query, score, doc_id = query[order], score[order], doc_id[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.kept, self.new, self.size = np.stack([query, score, doc_id])[:, keep], [], 0
        last = place == self.k - 1
        self.floor[query[last]] = score[last]
        return self.kept


def _search(docs: DataFrame, queries: list[tuple[int, list[str]]], k: int) -> DataFrame:
    """Best documents of some queries, each given with its distinct terms."""
    terms = sorted({t for _, own in queries for t in own})
    number = {t: i for i, t in enumerate(terms)}
    n_docs, n_all, holders = _statistics(docs, terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders], np.int64)
    uses = sorted((number[t], q) for q, (_, own) in enumerate(queries) for t in own)
    term_of, query_of = np.array(uses, np.int64).reshape(-1, 2).T
    starts = np.searchsorted(term_of, np.arange(len(terms) + 1))
    ids = np.array([i for i, _ in queries], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), k)
        for doc_id, n, counts in _scanned(batches, terms):
            if doc_id is None or not counts:
                continue
            at = np.fromiter(counts.keys(), np.int64, len(counts))
            tf = np.fromiter(counts.values(), np.int64, len(counts))
            length = 50 + 50 * n * n_docs // n_all  # 100 for a document of average length
            gain = weights[at] * (1_000_000_000 * tf // (1000 * tf + 20 * length))
            fan = starts[at + 1] - starts[at]
            place = np.arange(fan.sum()) + np.repeat(starts[at] - np.cumsum(fan) + fan, fan)
            scores = np.zeros(len(ids), np.int64)
            np.add.at(scores, query_of[place], np.repeat(gain, fan))
            best.add(doc_id, scores)
        query, score, found = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(score)], names=["item_id", "doc_id", "score"])

    rows = docs.mapInArrow(run, "item_id long, doc_id long, score long")
    order = [F.desc("score"), F.asc("doc_id")]
    some = Window.partitionBy("item_id", F.floor(F.col("task") / MERGED_TASKS)).orderBy(*order)
    rows = rows.withColumn("task", F.spark_partition_id()).withColumn("place", F.row_number().over(some)).where(F.col("place") <= k)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50, query_chars: int = QUERY_CHARS) -> DataFrame:
    """The ``k`` documents of ``docs(doc_id, text)`` that fit each of ``items(item_id, text)`` best.

    Terms are the runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    A term that df of the N documents with terms hold weighs w = floor(1000 ln((2N+2)/(2df+1))).
    With n terms in a document and L in all, m = 50 + (50 n N) div L, and the document scores the
    sum of w * ((10^9 tf) div (1000 tf + 20 m)) over the distinct terms of the item. Returned are
    ``item_id, rank, doc_id, score`` for scores above 0, equal ones by ascending ``doc_id``.

    Null and empty texts have no terms. Rows with one ``item_id`` are one item with the terms of
    all; rows without an id give no result. A repeated document row is ranked as often as it
    occurs; one without an id counts in the statistics only. Other columns are ignored. Items
    are answered in groups of at most ``query_chars`` characters (or one item), and every group
    scans the documents twice, so the automaton stays small however many items there are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    group: dict[int, set[str]] = {}
    size = 0
    for item_id, text in items.orderBy("item_id").toLocalIterator():
        if size + len(text) > query_chars and group and item_id not in group:
            found = found.unionByName(_search(docs, [(i, sorted(t)) for i, t in group.items()], k))
            group, size = {}, 0
        group.setdefault(item_id, set()).update(_plain(text.encode("utf-8", "replace")).decode("utf-8", "replace").split(" "))
        group[item_id].discard("")
        size += len(text)
    if group:
        found = found.unionByName(_search(docs, [(i, sorted(t)) for i, t in group.items()], k))
    return found
