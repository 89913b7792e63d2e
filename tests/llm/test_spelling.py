import itertools
import random

import numpy as np

from feedcheck.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio):
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words(seed, letters, sizes, n):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(n)}
    return {w: int(5 * 1.5 ** rng.randrange(20)) for w in words}


def test_pairs_share_half_and_differ_by_one_edit():
    for m in range(1, 8):
        words = sorted(made_up_words(m, "abé", [m, m + 1], 200))
        a, b = spelling.one_edit_pairs(np.array(words), m)
        got = list(zip(a.tolist(), b.tolist(), strict=True))
        want = {
            (i, j) for (i, v), (j, w) in itertools.permutations(enumerate(words), 2)
            if one_edit(v, w) and min(len(v), len(w)) == m and v[: m // 2] == w[: m // 2]
        }
        assert len(got) == len(set(got)) and set(got) == want


def test_variants_equal_brute_force_whatever_the_blocks(spark, monkeypatch):
    counts = made_up_words(1, "abc", [6, 7, 8], 300)
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")
    whole = {tuple(r) for r in spelling.spelling_variants(words).collect()}
    assert whole == expected(counts, 5)
    near = spelling.near_words(words, block_words=40).collect()
    assert {(r.word, r.n_near) for r in near} == {(w, k) for w, _, _, _, k, _ in whole if k}
    assert sum(1 for r in near) == len({r.word for r in near})


def test_counts_words_of_odd_texts(spark):
    rows = [("Été été ÉTÉ x1y", 1), ("été", 2), (None, 3), ("", None), ("été", 2)]
    found = dict(spelling.word_counts(spark.createDataFrame(rows, "text string, word long")).collect())
    assert found == {"Été": 1, "été": 3, "ÉtÉ": 1, "x": 1, "y": 1}


def test_empty_and_null_words(spark):
    words = spark.createDataFrame([(None, 9), ("short", 9), ("rarely", 4)], "word string, n long")
    assert spelling.spelling_variants(words).collect() == []
    assert spelling.spelling_variants(words.limit(0)).collect() == []
