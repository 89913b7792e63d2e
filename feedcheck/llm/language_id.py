"""Language identification with Kneser-Ney character models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.kneser_ney import GAP, Model, learn

ORDER = 4

_CLASSES = np.full(0x110000, GAP, np.uint16)
for _c in range(0x110000):
    if (_s := chr(_c)).isalpha():
        _l = ord(_s.lower()[0])
        _CLASSES[_c] = _l if _l < 3072 else 3072 + _l % 1024


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts in one array, one gap between words, and where each text ends.

    Case is dropped; letters beyond U+0BFF share 1,024 values, so that each fits in 12 bits.
    """
    data = [(t + " ").encode("utf-32-le", "surrogatepass") for t in texts]
    ends = np.cumsum([len(d) // 4 for d in data])
    codes = _CLASSES[np.frombuffer(b"".join(data), "<u4")]
    keep = codes != GAP
    keep[1:] |= codes[:-1] != GAP
    keep[ends - 1] = True  # the added space keeps texts apart
    return codes[keep], np.cumsum(keep)[ends - 1]


@dataclass
class LanguageModel:
    """Character models and, per language, the usual cross-entropy of its texts and its spread."""

    models: Model
    typical: np.ndarray
    spread: np.ndarray


def train(docs: DataFrame, label: str = "lang", order: int = ORDER) -> LanguageModel:
    """Learn one character model per value of ``label`` from all labelled texts.

    Rejection is calibrated on the training texts: the mean and spread of their
    cross-entropy per language.
    """
    models = learn(docs, label, order, letters)
    model = LanguageModel(models, np.zeros(len(models.labels)), np.ones(len(models.labels)))
    if models.labels:
        scored = identify(docs, model, keep=(label,)).where((F.col("lang_pred") == F.col(label)) & (F.col("n_letters") >= 50))
        usual = scored.groupBy("lang_pred").agg(F.avg("entropy").alias("mean"), F.coalesce(F.stddev("entropy"), F.lit(0.0)).alias("sd"))
        for r in usual.collect():
            model.typical[models.labels.index(r.lang_pred)] = r.mean
            model.spread[models.labels.index(r.lang_pred)] = max(r.sd, 0.05)
    return model


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = (), tolerance: float = 8.0) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, the columns named in ``keep``, ``lang_pred``, ``score`` (the share of
    the likelihood per letter, sharpened by length; 0 to 1), ``entropy``, ``n_letters`` and
    ``accepted``. Null texts and texts without letters give ``und`` with score 0 and are not
    accepted. Others are rejected if their cross-entropy lies more than ``tolerance`` spreads
    (wider for short texts) above what is usual for the language. Ties go to the first
    language by name; with no language learned every text is ``und``.
    """
    labels, typical, spread = model.models.labels, model.typical, model.spread

    def verdict(part: pa.RecordBatch, entropy: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        if labels:
            best = entropy.argmin(1)
            least = entropy[np.arange(len(n)), best]
            weight = np.minimum(np.maximum(n, 1), 200)[:, None]
            score = 1 / np.exp(np.minimum((least[:, None] - entropy) * weight, 0)).sum(1)
            limit = typical[best] + tolerance * spread[best] * (1 + 10 / np.sqrt(np.maximum(n, 1)))
            named = np.where(n > 0, np.array(labels, object)[best], "und")
        else:
            n = least = score = limit = np.zeros(len(n))
            named = np.full(len(n), "und", object)
        return pa.RecordBatch.from_arrays(
            [
                *part.columns, pa.array(named, pa.string()), pa.array(np.where(n > 0, score, 0.0)), pa.array(least.astype(float)),
                pa.array(n.astype(np.int64)), pa.array((n > 0) & (least <= limit)),
            ],
            names=[*part.schema.names, "lang_pred", "score", "entropy", "n_letters", "accepted"],
        )

    chosen = docs.select("doc_id", *keep, "text")
    known = ", ".join(f"`{n}` {t}" for n, t in chosen.dtypes[:-1])
    return model.models.judge(chosen, verdict, f"{known}, lang_pred string, score double, entropy double, n_letters long, accepted boolean")
