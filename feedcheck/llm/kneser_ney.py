"""Interpolated Kneser-Ney models over small units, learned and joined in Spark.

Units are small numbers (letters, or kinds of words). A model is one table per order, keyed by
the whole run of units, and grows with its corpus. Tasks hold a small model as sorted arrays and
score whole texts by themselves; the runs of texts are joined with the tables of a larger one.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.encoding import text_slices
from feedcheck.runtime import materialize

UNIT_BITS = 12
ARRAY_BYTES = 128 << 20  # models above this size stay in their tables
SCORED_BYTES = 200_000  # of texts turned into units at once; the arrays take far more memory
GAP = 32  # the unit between words and texts
UNSEEN = -2.0  # log weight of falling back past an order that no label has seen

Units = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
Verdict = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def grams(codes: np.ndarray, ends: np.ndarray, order: int) -> np.ndarray:
    """The run of ``order`` units ending at each place; gaps precede the first of each text."""
    out = np.zeros(len(codes), np.int64)
    padded = np.concatenate([np.full(order - 1, GAP, np.int64), codes.astype(np.int64)])
    for i in range(order):
        out = (out << UNIT_BITS) | padded[i : i + len(codes)]
    starts = np.concatenate([[0], ends[:-1]])
    for i in range(1, order):
        at = (starts + i - 1)[starts + i - 1 < ends]
        gaps = sum(GAP << (UNIT_BITS * j) for j in range(i, order))
        out[at] = out[at] & ((1 << (UNIT_BITS * i)) - 1) | gaps
    return out


def gram_counts(docs: DataFrame, label: str, order: int, units: Units) -> DataFrame:
    """``(label, gram, n)``: runs of units of all texts, counted per label.

    Tasks count their own rows first, so a run passes the shuffle once per task and label.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, 1, SCORED_BYTES)):
            table = {}
            for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                table.setdefault(name, []).append(text)
            for name, texts in table.items():
                found, n = np.unique(grams(*units(texts), order), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(found), pa.array(n)], names=["label", "gram", "n"])

    rows = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    counted = rows.select(F.col(label).cast("string").alias("label"), "text").mapInArrow(run, "label string, gram long, n long")
    return counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, order: int) -> list[DataFrame]:
    """Per order ``(label, gram, discounted, backoff)`` from the counts of the highest order.

    Lower orders count distinct preceding units. Runs seen once, twice and more often have
    discounts of their own. ``discounted`` is the run's share of its
    context after the discount, ``backoff`` the weight that its context leaves to the order
    below; the full probability is ``discounted + backoff * lower probability``.
    """
    tables, level = [], counts
    for k in range(order, 0, -1):
        level = materialize(level, f"grams-{k}")
        context = F.shiftright("gram", UNIT_BITS) if k > 1 else F.lit(0).cast("long")
        kind = F.least("n", F.lit(4))
        freq = [F.greatest(F.sum(F.when(kind == i, 1).otherwise(0)), F.lit(1)) for i in range(1, 5)]
        share = freq[0] / (freq[0] + 2 * freq[1])
        discounts = [F.greatest(i - (i + 1) * share * freq[i] / freq[i - 1], F.lit(0.1 * i)).alias(f"d{i}") for i in (1, 2, 3)]
        rows = level.withColumn("context", context).join(F.broadcast(level.groupBy("label").agg(*discounts)), "label")
        rows = rows.withColumn("d", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")))
        totals = rows.groupBy("label", "context").agg(F.sum("n").alias("total"), F.sum("d").alias("taken"))
        rows = rows.join(totals, ["label", "context"])
        tables.append(rows.select(
            "label", "gram", ((F.col("n") - F.col("d")) / F.col("total")).alias("discounted"),
            (F.col("taken") / F.col("total")).alias("backoff"),
        ))
        below = F.col("gram").bitwiseAND(F.lit((1 << (UNIT_BITS * (k - 1))) - 1))
        level = level.groupBy("label", below.alias("gram")).agg(F.count("*").alias("n"))
    return tables[::-1]


class Places:
    """Finds where numbers stand in an array of distinct ones, by a hash table of its places."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers
        bits = max(2 * len(numbers), 1).bit_length()
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, np.int32)
        waiting, slot = np.arange(len(numbers), dtype=np.int32), self._first_slot(numbers)
        while len(waiting):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = waiting[free]
            left = self.slots[slot] != waiting
            waiting, slot = waiting[left], (slot[left] + 1) & self.last

    def _first_slot(self, numbers: np.ndarray) -> np.ndarray:
        return ((numbers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each number, -1 for those that are not there."""
        slot = self._first_slot(wanted)
        found = self.slots[slot]
        if not len(self.numbers):
            return found
        other = np.flatnonzero((self.numbers[found] != wanted) & (found >= 0))
        slot = slot[other]
        while len(other):
            slot = (slot + 1) & self.last
            found[other] = at = self.slots[slot]
            left = (self.numbers[at] != wanted[other]) & (at >= 0)
            other, slot = other[left], slot[left]
        return found


@dataclass
class Model:
    """Per order the runs that any label has seen and their log probabilities under every label.

    They are in ``runs`` (sorted) and ``scores``, or in ``tables`` if they are too large for that.
    """

    labels: list[str]
    units: Units
    order: int
    runs: list[np.ndarray] = field(default_factory=list)
    scores: list[np.ndarray] = field(default_factory=list)
    tables: list[DataFrame] = field(default_factory=list)

    @functools.cached_property
    def places(self) -> list[Places]:
        """Per order where each run's scores are."""
        return [Places(runs) for runs in self.runs]

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per unit of each text under each label, and how many units are no gaps."""
        codes, ends = self.units(texts)
        starts = np.concatenate([[0], ends[:-1]])
        seen = np.concatenate([[0], np.cumsum(codes != GAP)])
        total = np.zeros((max(len(self.labels), 1), len(codes) + 1), np.float64)
        each = total[:, 1:]
        runs, open_places = grams(codes, ends, self.order), slice(None)
        for k in range(len(self.runs), 0, -1):
            at = self.places[k - 1](runs & ((1 << (UNIT_BITS * k)) - 1))
            unseen = np.flatnonzero(at < 0)
            for line, scores in zip(each, self.scores[k - 1].T, strict=True):
                found = scores[at]
                found[unseen] = UNSEEN
                line[open_places] += found
            runs, open_places = runs[unseen], np.arange(len(codes))[open_places][unseen]
        np.cumsum(total, axis=1, out=total)
        return ((total[:, starts] - total[:, ends]) / np.maximum(ends - starts, 1)).T, seen[ends] - seen[starts]

    def judge(self, rows: DataFrame, verdict: Verdict, schema: str) -> DataFrame:
        """``verdict`` of every text, given its other columns, its entropies and its number of units.

        ``text`` is the last column of ``rows``.
        """
        if self.tables:
            size = len(self.labels)

            def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    entropy = batch.column(batch.num_columns - 2).flatten().to_numpy().reshape(-1, size)
                    yield verdict(batch.select(batch.schema.names[:-2]), entropy, batch.column(batch.num_columns - 1).to_numpy())

            return self._joined(rows).mapInArrow(judged, schema)
        shared = rows.sparkSession.sparkContext.broadcast(replace(self, tables=[]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text", SCORED_BYTES):
                    entropy, n = shared.value.entropies([t or "" for t in part.column("text").to_pylist()])
                    yield verdict(part.select(part.schema.names[:-1]), entropy, n)

        return rows.mapInArrow(run, schema)

    def _joined(self, rows: DataFrame) -> DataFrame:
        """The columns of ``rows`` but the text, then entropies and number of units, by joins on the run."""
        units, order, size = self.units, self.order, len(self.labels)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text", SCORED_BYTES):
                    codes, ends = units([t or "" for t in part.column("text").to_pylist()])
                    runs = np.split(grams(codes, ends, order), ends[:-1])
                    counted = [np.unique(x, return_counts=True) for x in runs]
                    offsets = pa.array(np.cumsum([0, *(len(x) for x, _ in counted)]), pa.int32())
                    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in zip(*counted, strict=True)]
                    n = [int(np.count_nonzero(x != GAP)) for x in np.split(codes, ends[:-1])]
                    kept = [part.column(i) for i in range(part.num_columns) if part.schema.names[i] != "text"]
                    yield pa.RecordBatch.from_arrays([*kept, *lists, pa.array(n, pa.int64())], names=[*(x for x in part.schema.names if x != "text"), "_runs", "_times", "_n"])

        kept = [(name, kind) for name, kind in rows.dtypes if name != "text"]
        known = "".join(f"`{name}` {kind}, " for name, kind in kept)
        counted = rows.mapInArrow(run, f"{known}_runs array<long>, _times array<long>, _n long")
        counted = materialize(counted.withColumn("_row", F.monotonically_increasing_id()), "runs")
        each = counted.select("_row", F.explode(F.arrays_zip("_runs", "_times")).alias("x")).select("_row", F.col("x._runs").alias("gram"), F.col("x._times").alias("times"))
        found, choices = each.select("gram").distinct(), []
        for k in range(order, 0, -1):
            table = self.tables[k - 1].select(F.col("gram").alias(f"gram{k}"), F.col("scores").alias(f"scores{k}"))
            found = found.join(table, F.col("gram").bitwiseAND(F.lit((1 << (UNIT_BITS * k)) - 1)) == F.col(f"gram{k}"), "left")
            choices.append(F.transform(f"scores{k}", _plus(UNSEEN * (order - k))))
        found = found.select("gram", F.coalesce(*choices, F.array_repeat(F.lit(UNSEEN * order), size)).alias("scores"))
        sums = [-F.sum(F.col("times") * F.col("scores")[i]) / F.sum("times") for i in range(size)]
        entropies = each.join(found, "gram").groupBy("_row").agg(F.array(*sums).alias("_entropies"))
        return counted.join(entropies, "_row").select(*(f"`{name}`" for name, _ in kept), "_entropies", "_n")


def _plus(weight: float) -> Callable[[Column], Column]:
    return lambda score: score.cast("double") + weight


def _log_probabilities(tables: list[DataFrame], labels: list[str]) -> list[DataFrame]:
    """Per order ``(gram, scores)``: every run that any label has seen, under every label."""
    found: list[DataFrame] = []
    size = len(labels)
    for k, table in enumerate(tables, 1):
        table = table.join(_numbers(table, labels), "label")
        each = [(f"{name[0]}{i}", F.when(F.col("number") == i, F.col(name))) for name in ("discounted", "backoff") for i in range(size)]
        wide = table.groupBy("gram").agg(*(F.max(value).alias(name) for name, value in each))
        lower = [F.lit(1.0 / (1 << UNIT_BITS))] * size
        if k > 1:
            context = F.shiftright("gram", UNIT_BITS)
            contexts = table.select(context.alias("context"), "number", "backoff").groupBy("context").agg(
                *(F.max(F.when(F.col("number") == i, F.col("backoff"))).alias(f"c{i}") for i in range(size))
            )
            below = found[-1].select(F.col("gram").alias("below"), F.col("scores").alias("lower"))
            wide = wide.withColumn("context", context).join(contexts, "context")
            wide = wide.withColumn("below", F.col("gram").bitwiseAND(F.lit((1 << (UNIT_BITS * (k - 1))) - 1))).join(below, "below")
            lower = [F.exp(F.col("lower")[i]) for i in range(size)]
        weights = [F.coalesce(f"b{i}", *([f"c{i}"] if k > 1 else []), F.lit(1.0)) for i in range(size)]
        scores = [F.log(F.coalesce(f"d{i}", F.lit(0.0)) + weights[i] * lower[i]).cast("float") for i in range(size)]
        found.append(materialize(wide.select("gram", F.array(*scores).alias("scores")), f"scores-{k}"))
    return found


def _numbers(table: DataFrame, labels: list[str]) -> DataFrame:
    return F.broadcast(table.sparkSession.createDataFrame([(name, i) for i, name in enumerate(labels)], "label string, number int"))


def learn(docs: DataFrame, label: str, order: int, units: Units, array_bytes: int = ARRAY_BYTES) -> Model:
    """Learn one model per value of ``label`` from all texts that have one.

    Counting, discounts, contexts and probabilities are Spark aggregations and joins, sharded by
    run. Only a model of at most ``array_bytes`` is collected; scores are the same either way.
    """
    counts = materialize(gram_counts(docs, label, order, units), "grams")
    labels = sorted(r.label for r in counts.select("label").distinct().collect())
    model = Model(labels, units, order)
    if not labels:
        return model
    tables = _log_probabilities(kneser_ney(counts, order), labels)
    if sum(t.count() for t in tables) * (8 + 4 * len(labels)) > array_bytes:
        return replace(model, tables=tables)
    for table in tables:
        found = table.toArrow().combine_chunks()
        runs = found["gram"].to_numpy()
        by_run = np.argsort(runs)
        model.runs.append(runs[by_run])
        scores = found["scores"].combine_chunks().flatten().to_numpy().reshape(-1, len(labels))
        model.scores.append(np.asfortranarray(scores[by_run]))  # texts are scored label by label
    return model
