"""Groups spelling variants: frequent words one edit apart, found along a sorted vocabulary.

Two words of which the shorter has m letters and that differ by one edit share their first or
their last m // 2 letters. So the vocabulary is sorted twice, as written and reversed, and cut
into blocks of neighbours. A block is read like a tree of prefixes: the band of the edit matrix
that belongs to a prefix is computed once for all neighbours that share it, and a prefix that is
more than one edit away from a word is left with all words below it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedcheck.llm.encoding import slices
from feedcheck.runtime import broadcast_if_small, materialize

WORD = re.compile("[A-Za-zÀ-ÿ]+")
BLOCK_WORDS = 50_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all else unchanged."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in all ``text`` of ``docs``.

    A-Z count as lower case. Null and empty texts hold no words; other columns are ignored.
    Tasks count before anything is shuffled, so frequent words cost no more than rare ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (texts,) in slices([batch.column(0).to_pylist()], 0, 8_000_000):
                found = Counter(WORD.findall(lower_ascii("\n".join(t for t in texts if t))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
                )

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_pairs(forms: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(a, b)`` of the sorted words that share m // 2 first letters and are one edit apart.

    All words have m or m + 1 letters; pairs of two words of m + 1 letters are left out. The
    band holds the distances of a prefix of d letters to the first d - 1, d and d + 1 letters
    of a word, where 2 stands for all that is more than one edit.
    """
    letters = np.ascontiguousarray(forms.astype(f"U{m + 1}")).view(np.uint32).reshape(len(forms), m + 1)
    lengths = np.where(letters[:, m] == 0, m, m + 1)
    differs = letters[1:] != letters[:-1]
    common = np.where(differs.any(1), differs.argmax(1), m + 1)  # letters shared with the word before

    def prefixes(d: int) -> np.ndarray:
        """Where each distinct prefix of ``d`` letters begins."""
        return np.concatenate([[0], np.flatnonzero(common < d) + 1])

    depth = m // 2
    starts = prefixes(depth)
    word = np.arange(len(forms))
    node = np.searchsorted(starts, word, "right") - 1
    below, same, above = (np.full(len(forms), n, np.int8) for n in (1, 0, 1))
    padded = np.concatenate([letters, np.zeros((len(forms), 2), np.uint32)], axis=1)
    found = []
    while True:
        if depth >= m:  # words that end here
            distance = np.where(lengths[word] == depth, same, np.where(lengths[word] < depth, below, above))
            near = starts[node]
            hit = (distance == 1) & (lengths[near] == depth) & (np.minimum(lengths[word], depth) == m)
            found.append((word[hit], near[hit]))
        if depth == m + 1:
            return tuple(np.concatenate(side) for side in zip(*found, strict=True))
        deeper = prefixes(depth + 1)
        first = np.searchsorted(deeper, starts)
        fan = np.diff(np.append(first, len(deeper)))[node]
        up = np.repeat(np.arange(len(node)), fan)
        node = first[node][up] + np.arange(len(up)) - np.repeat(np.cumsum(fan) - fan, fan)
        word, below, same, above = word[up], below[up], same[up], above[up]
        letter = letters[deeper[node], depth]
        shorter = np.minimum(below + (padded[word, depth - 1] != letter), same + 1)
        equal = np.minimum(np.minimum(same + (padded[word, depth] != letter), above + 1), shorter + 1)
        longer = np.minimum(above + (padded[word, depth + 1] != letter), equal + 1)
        keep = (np.minimum(np.minimum(shorter, equal), longer) <= 1) & (letter != 0)
        word, node = word[keep], node[keep]
        below, same, above = (np.minimum(n[keep], 2).astype(np.int8) for n in (shorter, equal, longer))
        starts, depth = deeper, depth + 1


def _near_in_block(table: pa.Table) -> pa.Table:
    """For each word of a block: how many near words it has there, and the most frequent one.

    Pairs of two guests from earlier blocks are left to the block they come from.
    """
    out = []
    lengths, backward = table["m"].to_numpy(), table["backward"].to_numpy()
    for m, reverse in sorted(set(zip(lengths.tolist(), backward.tolist(), strict=True))):
        part = table.filter(pa.array((lengths == m) & (backward == reverse))).sort_by("form")
        forms = np.array(part["form"].to_pylist())
        n, guest = part["n"].to_numpy(), part["guest"].to_numpy()
        words = np.array([f[::-1] for f in forms.tolist()]) if reverse else forms
        a, b = one_edit_pairs(forms, m)
        keep = ~(guest[a] & guest[b])
        if reverse:  # pairs that also share their first letters were found in the other order
            half = m // 2
            keep &= words.astype(f"U{half}")[a] != words.astype(f"U{half}")[b]
        a, b = a[keep], b[keep]
        place = np.argsort(np.argsort(words))
        order = np.lexsort((place[b], -n[b], a))
        a, b = a[order], b[order]
        each, first, count = np.unique(a, return_index=True, return_counts=True)
        out.append(pa.table({
            "word": pa.array(words[each].tolist(), pa.string()), "n_near": pa.array(count, pa.int64()),
            "near": pa.array(words[b[first]].tolist(), pa.string()), "near_n": pa.array(n[b[first]], pa.int64()),
        }))
    return pa.concat_tables(out)


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, n_near, near, near_n)`` for each of ``words(word, n)`` with words one edit away.

    ``near`` is the most frequent of them (ties: the first in code-point order). Words are
    unique and have at least two letters. Blocks hold about ``block_words`` entries, whatever
    the vocabulary; words whose neighbours go on in later blocks visit those as guests.
    """
    classes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m")
    entries = words.select("word", "n", classes)
    sides = [entries.select("m", F.lit(r).alias("backward"), f.alias("form"), "n") for r, f in
             ((False, F.col("word")), (True, F.reverse("word")))]
    entries = sides[0].unionByName(sides[1])
    count = 4 * words.count()
    keys = ["m", "backward", "form"]
    entries = materialize(
        entries.repartitionByRange(max(1, count // block_words), *keys).withColumn("block", F.spark_partition_id()), "sorted-words"
    )
    half = F.expr("left(form, m div 2)")
    # A block's own range of prefixes: what its first and its last word share.
    first, last = F.min(F.struct(*keys)), F.max(F.struct(*keys))
    ranges = entries.groupBy("block").agg(first.alias("first"), last.alias("last")).select(
        F.col("block").alias("later"), "first.m", "first.backward", F.expr("left(first.form, first.m div 2)").alias("half"),
        F.when((F.col("first.m") == F.col("last.m")) & (F.col("first.backward") == F.col("last.backward")),
               _shared(F.col("first.form"), F.col("last.form"))).otherwise(F.lit("")).alias("shared"),
    )
    visits = entries.withColumn("half", half).join(broadcast_if_small(ranges), ["m", "backward", "half"]).where(
        (F.col("block") < F.col("later")) & F.expr("levenshtein(shared, left(form, length(shared)), 2) >= 0")
    )
    own = entries.withColumn("guest", F.lit(False))
    guests = visits.select("m", "backward", "form", "n", F.col("later").alias("block"), F.lit(True).alias("guest"))
    found = own.unionByName(guests).groupBy("block").applyInArrow(
        _near_in_block, "word string, n_near long, near string, near_n long"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")
    )


def _shared(a, b):
    """The letters with which both texts begin."""
    same = F.transform(F.sequence(F.lit(1), F.least(F.length(a), F.length(b))), lambda i: F.substring(a, F.lit(1), i) == F.substring(b, F.lit(1), i))
    return F.substring(a, F.lit(1), F.size(F.filter(same, lambda s: s)))


def spelling_variants(words: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each frequent word with the form it is a variant of.

    ``words`` has unique ``word`` and its count ``n``; other columns are ignored, and so are
    null words. Kept are words of at least ``min_chars`` letters (two at least) and ``min_count``
    occurrences. Two of them are near if they differ by one inserted, deleted or replaced
    letter. A word's ``form`` is its most frequent near word (ties: the first in code-point
    order) if that is at least ``ratio`` (above 1) times as frequent, else null. ``root`` is
    reached by following forms, the word itself if it has none. Also returned: ``n``, ``n_near``
    (near words, 0 if none) and ``form_n``. An empty table gives an empty result.
    """
    if min_chars < 2 or ratio <= 1:
        raise ValueError("min_chars must be at least 2 and ratio above 1")
    frequent = (F.length("word") >= min_chars) & (F.col("n") >= min_count)
    words = materialize(words.where(frequent).select("word", F.col("n").cast("long").alias("n")), "frequent-words")
    is_variant = F.col("near_n") >= ratio * F.col("n")
    found = materialize(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_variant, F.col("near")).alias("form"), F.when(is_variant, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    # Frequencies grow along forms, so chains are short and end; each round doubles the steps.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = broadcast_if_small(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        joined = materialize(roots.join(further, "root", "left"), "variant-roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
