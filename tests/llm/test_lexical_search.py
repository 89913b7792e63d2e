import math
import random
import re
from collections import Counter

from feedcheck.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, n_all = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id in {i for i, _ in items if i is not None}:
        own, scores = {t for i, text in items if i == item_id for t in terms(text)}, []
        for doc_id, counts in held:
            m = 50 + 50 * sum(counts.values()) * n_docs // n_all
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in own & counts.keys()
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["a", "B", "ab", "é", "É", "x1", "ß\xa0ß", "one", "One", "two"]
    docs = [(i, "".join(rng.choice(words) + rng.choice(" .,\n_") for _ in range(rng.randrange(1, 40)))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, " .,"), (None, "one two"), (7, "one two"), (7, "one two"), (303, "one " * 50_000)]
    items = [(1, "One é"), (1, "ab"), (2, None), (3, "..."), (None, "one"), (4, "not there"), (5, "ß\xa0ß x1 b a")]
    want = expected(docs, items, 7)
    tables = (
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int"),
    )
    assert sorted(map(tuple, search(*tables, k=7).collect())) == want
    assert sorted(map(tuple, search(*tables, k=7, query_chars=1).collect())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
