"""Text preparation operators on small rows made up for the tests, odd ones included."""

import os
import random
import textwrap
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedcheck.llm import (
    encoding, fingerprints, html_text, kneser_ney, language_id, licenses, near_duplicates, packing, pieces, quality, token_store, top_k,
)

ODD = [None, "", " ", "a", "a  b", "éè 中文字 \U0001f600", "x" * 3000, "tab\tand\nline", "  two   three  "]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def table(spark, texts, extra=True):
    """Documents with a column whose name clashes with names the operators use."""
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ("ids" if extra else "other") + " string").repartition(3)


def prose(seed, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi".split()):
    r = random.Random(seed)
    return " ".join(r.choice(words) + str(r.randint(0, 99)) for _ in range(n))


def brute_force_groups(texts):
    def shingles(t):
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark):
    texts = list(ODD)
    for family in range(6):
        base = prose(family, 120).split()
        for copy in range(25):
            r, words = random.Random(family * 100 + copy), list(base)
            for _ in range(copy % 9):
                words[r.randrange(len(words))] = "edit" + str(r.random())
            texts.append(" ".join(words))
    got = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates.near_duplicate_groups(table(spark, texts).limit(0)).count() == 0


def test_pieces_of_cut_texts_equal_the_library(spark):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    model = pieces.piece_model(path)[0]
    r = random.Random(3)
    long = ["".join(r.choice(["ab", "the ", " ", "中", "\n", "ing", "é", "  "]) for _ in range(4000)), prose(1, 900), "a" * 3000]
    texts = ODD + long
    encoded = pieces.encode(table(spark, texts, False), path, chunk=700, overlap=120)
    rows = pieces.decode(encoded, path).orderBy("doc_id", "chunk").collect()
    for i, text in enumerate(texts):
        mine = [x for x in rows if x.doc_id == i]
        ids = np.frombuffer(b"".join(x.ids for x in mine), "<u4").tolist()
        assert ids == model.encode(text or "") and "".join(x.text for x in mine) == (text or "")
        assert [x.start for x in mine] == [sum(y.n_tokens for y in mine[:k]) for k in range(len(mine))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_whole_texts(name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
    r = random.Random(5)
    texts = [*ODD, "see <|endoftext|> here", "<|startoftext|>A\nB", "İΣ 'S x'T"]
    texts += ["".join(r.choice(" aB\n\t'1.éΣsT\0\xa0") for _ in range(r.randint(0, 30))) for _ in range(3000)]
    got = encoding.json_encoder(f"{TOKENIZERS}/{name}")(texts)
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == want


def test_packing_places_every_token_once(spark):
    texts = ODD + [prose(i, 1 + 37 * i) for i in range(40)]
    rows = packing.pack(table(spark, texts), f"{TOKENIZERS}/word_bpe_49k.json", window=256, balanced=4).collect()
    encode = encoding.json_encoder(f"{TOKENIZERS}/word_bpe_49k.json")
    for i, ids in enumerate(encode(texts)):
        mine = sorted((x for x in rows if x.doc_id == i), key=lambda x: x.start)
        assert b"".join(x.ids for x in mine) == ids + (2).to_bytes(4, "little")
    windows = {}
    for x in sorted(rows, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == windows.get(x.sequence_id, 0)
        windows[x.sequence_id] = x.offset + x.length
    assert all(n == 256 or n & (n - 1) == 0 for n in windows.values())


def test_token_files_round_trip(spark, tmp_path):
    texts = ODD + [prose(i, 50 * i) for i in range(30)]
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    index = token_store.write_tokens(table(spark, texts), f"file://{tmp_path}/store", path, frame_bytes=3000)
    rows = token_store.read_tokens(token_store.with_corpus_start(index), f"file://{tmp_path}/store").orderBy("doc_id").collect()
    want, start = encoding.json_encoder(path)(texts), 0
    for row, ids in zip(rows, want, strict=True):
        assert row.ids == ids + (2).to_bytes(4, "little") and row.start == start
        start += row.n_tokens
    one = token_store.read_tokens(index.where("doc_id = 20"), f"file://{tmp_path}/store").first()
    assert zlib.crc32(one.ids) == zlib.crc32(rows[20].ids)


def test_languages_held_out(spark):
    words = {"aa": "kalo mira tusen", "bb": "zwert plock grim", "cc": "жизнь мир дом"}
    rows = [(i, " ".join(random.Random(i).choices(words[k].split(), k=20)), k) for i, k in enumerate(sorted(words) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 3 < 2 or doc_id < 9"))
    found = language_id.identify(docs.withColumn("score", F.lit("clash")), model, keep=("lang",)).collect()
    assert all(r.lang_pred == r.lang and r.accepted for r in found)
    odd = language_id.identify(table(spark, [None, "", "12 !?", "kalo"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "aa"]
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(docs.limit(0))).collect()} == {"und"}


def test_runs_are_told_apart_however_large_the_model(spark):
    rows = [(i, prose(i, 40, ["kalo", "mira", "tusen", "жизнь", "дом"]), "ab"[i % 2]) for i in range(40)] + [(40, None, "a"), (41, "zq xw", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    small = kneser_ney.learn(docs, "lang", 4, language_id.letters)
    large = kneser_ney.learn(docs, "lang", 4, language_id.letters, array_bytes=0)
    assert large.tables and not small.tables

    def verdict(part, entropy, n):
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(list(entropy)), pa.array(n)], names=["doc_id", "entropy", "n"])

    found = [{r.doc_id: (*r.entropy, r.n) for r in m.judge(docs.select("doc_id", "text"), verdict, "doc_id long, entropy array<double>, n long").collect()} for m in (small, large)]
    assert found[0].keys() == found[1].keys() == set(range(42))
    assert all(found[0][i] == pytest.approx(found[1][i], abs=1e-5) for i in found[0])


def test_unseen_runs_count_as_unseen(spark):
    model = kneser_ney.learn(spark.createDataFrame([("укhц", "a")], "text string, lang string"), "lang", 4, language_id.letters)
    entropy = model.entropies(["mtлx"])[0][0, 0]  # four new letters and the known gap after them
    assert entropy * 5 == pytest.approx(-(4 * 4 + 3) * kneser_ney.UNSEEN - model.scores[0][0, 0], abs=1e-4)


def test_quality_separates_junk(spark):
    fine = [(i, prose(i, 60).replace("0", "") + ".", "en") for i in range(60)]
    junk = [(100, prose(1, 60).upper() + "!!", "en"), (101, "### ".join(prose(2, 60).split()), "en"), (102, "same " * 80, "en"), (103, None, "en"), (104, "", None)]
    docs = spark.createDataFrame(fine + junk, "doc_id long, text string, lang string")
    verdicts = {r.doc_id: r.accepted for r in quality.score(docs, quality.train(docs.where("doc_id < 50"))).collect()}
    assert all(verdicts[i] for i, _, _ in fine) and not any(verdicts[i] for i, _, _ in junk)


def test_quality_rejects_text_of_unknown_letters_in_known_shapes(spark):
    texts = [prose(i, 80) for i in range(60)]
    same_shapes = str.maketrans("abdegilmnoptuz", "qxzjkvwqxzjkvw")  # made-up gibberish
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = quality.train(docs.where("doc_id < 50"))
    unseen = spark.createDataFrame([(i, t.translate(same_shapes), "en") for i, t in enumerate(texts)], docs.schema)
    assert quality.score(docs, model).where("accepted").count() == 60
    assert quality.score(unseen, model).where("accepted").count() == 0
    assert quality.score(docs.limit(0), model).count() == 0


def test_quality_calibrates_on_trusted_texts_only(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 30), "en") for i in range(30)], "doc_id long, text string, lang string")
    scored, score = [], quality.score
    monkeypatch.setattr(quality, "score", lambda rows, model: scored.append(rows.count()) or score(rows, model))
    quality.train(docs, docs.where("doc_id < 7").select("doc_id"))
    assert scored == [7]


def test_places_of_numbers():
    numbers = np.unique(np.random.default_rng(3).integers(0, 5000, 2000)) << 12
    wanted = np.arange(6000) << 12
    want = {n: i for i, n in enumerate(numbers.tolist())}
    assert kneser_ney.Places(numbers)(wanted).tolist() == [want.get(n, -1) for n in wanted.tolist()]
    assert kneser_ney.Places(numbers[:0])(wanted[:3]).tolist() == [-1, -1, -1]


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(1)
    data = [(i, r.normal(0, 0.2, 24).tolist()) for i in range(300)] + [(300 + i, [0.5] * 24) for i in range(9)]
    odd = [(400, None), (401, []), (402, [None] * 24), (403, [float("nan")] * 24), (404, [float("inf")] * 24), (405, [1.0])]
    vectors = top_k.quantised(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = top_k.top_k(vectors, vectors.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    ints = np.floor(np.array([v for _, v in data]) * 256).astype(int)
    want = []
    for q in range(0, 309, 50):
        best = sorted((-int(ints[q] @ ints[i]), i) for i in range(309) if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(x) for x in got] == want


def test_page_text(spark):
    shared = "<div><p>Our weekly letter reaches many readers.</p></div>"
    body = "<html><head><title>T</title><script>'<p>no</p>'</script></head><body><nav><a>Menu</a></nav>{}<div class='comments'><p>First!</p></div><footer>Foot</footer>"
    pages = [(i, "http://h.example/a", body.format(shared + f"<p>Own text {i} &amp; more<br>here.<p>Second <b>part</b> {i}")) for i in range(12)]
    pages += [(20, "http://h.example/b", body.format("<div>Side</div><article><header><h1>Head</h1></header><p>Inner  text</article>")), (21, None, None), (22, "x", "")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(rows).collect()}
    assert got[3][0] == "Own text 3 & more here.\n\nSecond part 3"
    assert got[20][0] == "Head\n\nInner text" and got[21] == got[22] == ("", 0)


@pytest.mark.parametrize("page", [
    "<div class='content with-sidebar'>{}</div>",
    "<div class='elementor-widget-container'>{}</div>",
    "<article class='post comment-status-open'>{}</article>",
    "<main class='widget'>{}</main>",
    "<div class='widget'><i>Side</i><article>{}</article></div><p>Other</p>",
    "<form action='/'><label>Search</label><input><button>Go</button>{}</form>",
    "<article>{}</article><div class='comments-area'><article>First!</article></div><aside><article>Teaser</article></aside>",
    "<article>{}<div id='comments'><article class='comment'>First!</article></div></article>",
    "<div class='site-footer'>Foot</div><div class='ad'>Buy</div><div class='cookie-banner'>Cookies</div>{}",
    "<aside><article>{}</article></aside>",
    "<div title='a hidden gem' data-id='menu'>{}</div>",
    "<div hidden>Later</div><div style='color: red; display: none'>Never</div>{}",
])
def test_page_text_survives_names_around_it(page):
    text = "The whole story."
    assert [t for t, _ in html_text.parse(f"<html><body class='sidebar'>{page.format(f'<p>{text}</p>')}</body></html>")] == [text]


def test_page_text_keeps_paragraphs_that_articles_share(spark):
    side = "<div><ul><li>Our offices</li><li>Our people</li></ul></div>"
    said = "<p>He did not reply.</p>"
    pages = [(i, "http://h.example/a", f"{side}<p>Story {i}.</p>{said if i % 10 == 0 else ''}") for i in range(50)]
    pages += [(i, "http://m.example/a", f"<article><div><p>Story {i}.</p>{said}</div></article>") for i in range(50, 60)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}." + ("\n\nHe did not reply." if i % 10 == 0 or i >= 50 else "") for i in range(60)}


@pytest.mark.parametrize("page", [
    "<p>Text</p><a " + "title='' " * 500 + "rel='",
    "<p>Text</p>" + "<a " * 100_000,
    "<p>Text</p>" + "<!" * 100_000,
    "<div>" * 50_000 + "<p>Text</p>" + "</x>" * 50_000,
    "<b>" * 50_000 + "<p>Text</p>" + "<div>" * 50_000,
])
def test_page_text_takes_time_in_step_with_broken_pages(page):
    start = time.process_time()
    assert [t for t, _ in html_text.parse(page)] == ["Text"]
    assert time.process_time() - start < 5


def test_fingerprints(spark):
    texts = ODD + [prose(1, 200), prose(1, 200), prose(1, 200) + " changed", prose(2, 200)]
    prints = fingerprints.add_fingerprints(table(spark, texts), "doc_id", {"text": "fingerprint"})
    got = {r.doc_id: r.fingerprint for r in prints.collect()}
    n = len(ODD)
    assert got[0] == got[1] == got[2] == 0 and got[n] == got[n + 1]

    def apart(a, b):
        return ((got[a] ^ got[b]) & (2**64 - 1)).bit_count()

    assert apart(n, n + 2) <= 6 < 16 < apart(n, n + 3)
    r = random.Random(1)
    values = [r.getrandbits(63) for _ in range(60)]
    values += [v ^ sum(1 << b for b in r.sample(range(63), r.randint(0, 5))) for v in values]
    every = spark.createDataFrame([(v,) for v in [*values, None]], "fingerprint long")
    found = {(x.query, x.fingerprint) for x in fingerprints.within_radius(every, every).collect()}
    assert found == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3}


def test_licenses(spark):
    texts = [None, "", "no notice, but a licence to fish", "text\nReleased under the MIT License.\nmore", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0."]
    got = {(r.doc_id, r.line_no, r.license) for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert got == {(3, 1, "MIT"), (4, 0, "CC-BY-NC-4.0"), (5, 0, "CC-BY-4.0")}


def test_licenses_in_long_lines(spark):
    texts = [f"{prose(i, 900)} {notice} {prose(i + 99, 900)}" for i, (_, notice) in enumerate(licenses.TEMPLATES)]
    got = {r.doc_id: r.license for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(licenses.TEMPLATES)}


def test_licenses_over_lines_and_side_by_side(spark):
    texts = ["int x;\n" + textwrap.fill(notice, 70, initial_indent=" * ", subsequent_indent=" * ") + "\n */" for _, notice in licenses.TEMPLATES]
    texts.append("Code: Released under the MIT License. Text: Licensed under CC BY 4.0.")
    rows = sorted(licenses.scan_licenses(table(spark, texts)).collect(), key=lambda r: (r.doc_id, r.start))
    assert [(r.doc_id, r.license) for r in rows] == [(i, name) for i, (name, _) in enumerate(licenses.TEMPLATES)] + [(len(texts) - 1, "MIT"), (len(texts) - 1, "CC-BY-4.0")]
    assert all(r.notice == texts[r.doc_id][r.start : r.end] and r.last_line_no - r.line_no == r.notice.count("\n") for r in rows)
    assert rows[0].line_no == 1 and rows[0].last_line_no > 5 and rows[-1].notice == "Licensed under CC BY 4.0"


GNU_NOTICE = """This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} License as
published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."""


@pytest.mark.parametrize(("text", "name"), [
    (GNU_NOTICE.format("program", ":", "General Public", ",", "3"), "GPL-3.0"),
    (GNU_NOTICE.format("program", ";", "General Public", ";", "2"), "GPL-2.0"),
    (GNU_NOTICE.format("library", ";", "General Public", ";", "2"), "GPL-2.0"),
    (GNU_NOTICE.format("program", ":", "Affero General Public", ",", "3"), "AGPL-3.0"),
    (GNU_NOTICE.format("library", ":", "Lesser General Public", ",", "3"), "LGPL-3.0"),
    (GNU_NOTICE.format("library", ";", "Lesser General Public", ";", "2.1"), "LGPL-2.1"),
    (GNU_NOTICE.format("library", ";", "Library General Public", ";", "2"), "LGPL-2.0"),
    (licenses.BSD + "\n\n" + licenses.BSD_AS_IS + " AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.", "BSD-2-Clause"),
    (licenses.BSD + "\n\n" + licenses.BSD_NAMES + "\n\n" + licenses.BSD_AS_IS, "BSD-3-Clause"),
    (licenses.BSD.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in") + "\n" + licenses.BSD_AS_IS, "BSD-2-Clause"),
    ("This is not released under the MIT License.", None),
    ("It isn't licensed under CC BY 4.0.", None),
    ("Sell it? No. Released under the MIT License.", "MIT"),
    ("Licensed under the GNU Affero Public Licence of our own making, version 3.", None),
])
def test_licenses_that_share_their_wording(text, name):
    match = licenses.Matcher()
    for page in (text, f"{prose(1, 60)}. {text} {prose(2, 60)}"):
        assert [found[2] for found in match(page)] == ([name] if name else [])
