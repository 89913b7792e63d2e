"""Quality filter: perplexity under a Kneser-Ney model of trusted text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.kneser_ney import GAP, UNIT_BITS, Model, gram_counts, learn
from feedcheck.runtime import broadcast_if_small, materialize

ORDER = 3
STEADY = 40  # units of usual text added to each document
LOWER, UPPER, DIGIT, POINT, SYMBOL = 1, 2, 4, 8, 16

SHAPES = 32 * 5 * 5 * 4  # units for rare words
LETTERS = 512  # units for letters; those beyond the Latin ones share half of them
FREQUENT = (1 << UNIT_BITS) - SHAPES - LETTERS - GAP - 1  # units left for words of their own
TRUSTED_IDS = 4_000_000  # trusted ids that are broadcast; about 100 MB

_LOWER = np.arange(0x110000, dtype=np.uint32)
_KINDS = np.full(0x110000, SYMBOL, np.uint8)
for _c in range(0x110000):
    _s = chr(_c)
    if _s.isspace():
        _KINDS[_c] = 0
    elif _s.isalpha():
        _KINDS[_c] = UPPER if _s.isupper() else LOWER
        _LOWER[_c] = ord(_s.lower()[0])
    elif _s.isdigit():
        _KINDS[_c] = DIGIT
    elif _s in ".,;:?!'\"()-–—’“”«»¿¡":
        _KINDS[_c] = POINT


@dataclass
class _Words:
    """The words of some texts: their characters in lower case and the kinds of these."""

    codes: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ends_by_text: np.ndarray  # how many words all texts up to each one have
    place: np.ndarray  # of each character in its word
    keys: np.ndarray  # a hash of each word


def _words(texts: list[str]) -> _Words:
    data = [(t + " ").encode("utf-32-le", "surrogatepass") for t in texts]
    codes = np.frombuffer(b"".join(data), "<u4")
    kinds, codes = _KINDS[codes], _LOWER[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], kinds != 0, [False]])))
    starts, ends = edges[::2], edges[1::2]
    place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    mixed = (codes.astype(np.uint64) | (place.astype(np.uint64) << np.uint64(21))) * np.uint64(0x7FB5D329728EA185)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x81DADEF4BC2DD44D)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mixed ^ (mixed >> np.uint64(32)), out=sums[1:])
    keys = ((sums[ends] - sums[starts]) >> np.uint64(1)).astype(np.int64)
    return _Words(codes, kinds, starts, ends, np.searchsorted(starts, np.cumsum([len(d) // 4 for d in data])), place, keys)


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word, and where each text's words end."""
    words = _words(texts)
    return words.keys, words.ends_by_text


@dataclass
class WordUnits:
    """Turns texts into units: frequent words stand for themselves, all others are spelt out.

    A spelt word begins with a unit for how it is written: the kinds of characters after the
    first, the kind of the first, a length class, whether several marks stand in the word, and
    whether it repeats the word before. Its letters follow, so a word that no trusted text holds
    is judged by its spelling. A repeated frequent word is written by its first unit only.
    ``frequent`` holds sorted word keys.
    """

    frequent: np.ndarray

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        w = _words(texts)
        if not len(w.starts):
            return np.full(len(texts), GAP, np.int64), np.arange(1, len(texts) + 1)
        first = w.kinds[w.starts].copy()
        rest = w.kinds.copy()
        rest[w.starts] = 0
        flags = np.bitwise_or.reduceat(rest, w.starts)
        marks = np.concatenate([[0], np.cumsum(w.kinds >= POINT)])
        several = marks[w.ends] - marks[w.starts] > 1
        length = np.searchsorted([3, 6, 10, 16], w.ends - w.starts, side="right")
        again = np.concatenate([[False], w.keys[1:] == w.keys[:-1]])
        start_kind = np.searchsorted([LOWER, UPPER, DIGIT, POINT], first, side="left")  # 0 to 4
        units = ((np.minimum(flags, 31).astype(np.int64) * 5 + start_kind) * 5 + length) * 4 + 2 * several + again
        known = np.zeros(len(units), bool)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, w.keys), len(self.frequent) - 1)
            known = self.frequent[at] == w.keys
            units = np.where(known & ~again, SHAPES + LETTERS + at, units)
        # Where each word's units begin once the letters of spelt words stand between them.
        letter = (w.kinds == LOWER) | (w.kinds == UPPER)
        before = np.concatenate([[0], np.cumsum(letter)])
        spelt = np.where(known, 0, before[w.ends] - before[w.starts])
        begin = np.arange(len(units)) + np.cumsum(spelt) - spelt
        out = np.empty(len(units) + int(spelt.sum()), np.int64)
        out[begin] = units
        inside = w.kinds != 0
        codes = w.codes[inside][letter[inside] & np.repeat(~known, w.ends - w.starts)].astype(np.int64)
        plain = LETTERS // 2
        far = np.flatnonzero(codes >= plain)
        codes[far] = plain + codes[far] % plain
        spells = np.ones(len(out), bool)
        spells[begin] = False
        out[spells] = SHAPES + codes
        ends = np.append(begin, len(out))[w.ends_by_text]
        return np.insert(out + GAP + 1, ends, GAP), ends + np.arange(1, len(texts) + 1)


def frequent_words(docs: DataFrame, n: int = FREQUENT) -> np.ndarray:
    """Keys of the ``n`` words with the highest share of any language's words in ``docs``."""
    counts = materialize(gram_counts(docs, "lang", 1, word_keys), "word-counts")
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "label").groupBy("gram").agg(F.max(F.col("n") / F.col("total")).alias("share"))
    return np.sort(np.array([r.gram for r in shares.orderBy(F.desc("share"), "gram").limit(n).collect()], np.int64))


@dataclass
class QualityModel:
    """Model of trusted text; per language the usual cross-entropy and the highest accepted one."""

    models: Model
    typical: np.ndarray
    limits: np.ndarray


def train(docs: DataFrame, trusted: DataFrame | None = None, quantile: float = 0.995, margin: float = 0.75) -> QualityModel:
    """Learn the usual words of trusted texts and how they are written, language by language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``trusted`` names the documents to learn
    from by ``doc_id`` (all, if it is not given). The limit of a language is the given quantile
    of its trusted texts' cross-entropy plus ``margin``. Texts without a language form one of
    their own. Up to TRUSTED_IDS trusted ids are sent to the texts; more are joined by a shuffle.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    if trusted is not None:
        trusted = broadcast_if_small(materialize(trusted.select("doc_id").distinct(), "trusted"), TRUSTED_IDS)
    chosen = docs if trusted is None else docs.join(trusted, "doc_id", "left_semi")
    models = learn(chosen, "lang", ORDER, WordUnits(frequent_words(chosen)))
    size = len(models.labels)
    model = QualityModel(models, np.zeros(size), np.full(size, np.inf))
    scored = materialize(score(chosen, model).select("doc_id", "lang", "n_units", "entropy"), "scores")
    usual = scored.groupBy("lang").agg(F.avg("entropy").alias("usual"))
    steadied = F.col("entropy") + F.col("usual") * STEADY / (F.col("n_units") + STEADY)
    limits = scored.join(F.broadcast(usual), "lang").groupBy("lang", "usual").agg(F.percentile_approx(steadied, quantile, 10_000).alias("limit"))
    for r in limits.where("limit is not null").collect():
        if r.lang in models.labels:
            model.typical[models.labels.index(r.lang)] = r.usual
            model.limits[models.labels.index(r.lang)] = r.limit + margin
    return model


def score(docs: DataFrame, model: QualityModel, steady: int = STEADY) -> DataFrame:
    """Perplexity of every whole text under the model of its language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Returns ``doc_id``, ``lang``, ``n_units``,
    ``entropy`` (per unit; short texts are drawn to the usual value by ``steady`` units of it),
    ``perplexity`` and ``accepted``. Texts without words, null ones included, are rejected and
    have a null entropy. A language without trusted text is judged by the language whose
    model fits best, or accepted if there is no model at all.
    """
    labels, usual, limits = model.models.labels, model.typical, model.limits
    numbers = {name: i for i, name in enumerate(labels)}

    def verdict(part: pa.RecordBatch, entropy: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        value, fine = np.zeros(len(n)), n > 0
        if numbers:
            own = np.array([numbers.get(name, -1) for name in part.column("lang").to_pylist()], np.int64)
            own = np.where(own < 0, entropy.argmin(1), own)
            value = (entropy[np.arange(len(n)), own] * n + usual[own] * steady) / (n + steady)
            fine = (n > 0) & (value <= limits[own])
        return pa.RecordBatch.from_arrays(
            [*part.columns, pa.array(n.astype(np.int64)), pa.array(value.astype(float), mask=n == 0), pa.array(fine)],
            names=["doc_id", "lang", "n_units", "entropy", "accepted"],
        )

    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    found = model.models.judge(rows, verdict, f"doc_id {kind}, lang string, n_units long, entropy double, accepted boolean")
    return found.withColumn("perplexity", F.exp("entropy"))
