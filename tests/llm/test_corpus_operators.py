"""The corpus operators against plain Python on small rows, odd ones included."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import (contamination, language, licenses, main_text, mixing, repeated_spans, search, similar_documents,
                            token_counts, url_reputation)
from marketlake.llm.components import components
from marketlake.llm.words import ALPHANUMERIC, word_chunks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Score double"
LOWER = {i: i + 32 for i in range(65, 91)}


def rows_of(texts, **more):
    return [(i, t, more.get("lang", "en"), f"s{i % 3}" if i % 5 else None, len(t or ""), 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: random words, copies, near copies, shared passages and odd texts."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(draw.choices(words, k=draw.randint(30, 120))) for _ in range(30)]
    near = []
    for text in base[:12]:
        own = text.split()
        own[draw.randrange(len(own))] = "changed"
        near.append(" ".join(own))
    passage = " ".join(draw.choices(words, k=45))
    shared = [f"{a} {passage} {b}" for a, b in zip(base[12:18], base[18:24], strict=True)]
    odd = [None, "", " \n\t ", "one", "Two words", "a " * 300, "é" * 50, "x y z", base[0], base[0], "..."]
    return base + near + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA)


def test_repeated_spans(docs, texts):
    got = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                keep[at : at + 20] = [False] * 20
            seen.add(window)
        kept = b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), keep.count(False), kept)
    assert "Score" in repeated_spans.remove_repeated_spans(docs).columns


def test_windows_of_equal_short_hashes_stay(spark):
    """Made-up texts: their windows differ in the last word only and agree in the low 32 bits of their hashes."""
    same = " ".join(f"w{i}" for i in range(19))
    rows = [(1, f"{same} x108452"), (2, f"{same} x120394"), (3, f"{same} x120394")]
    got = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {1: 0, 2: 0, 3: 20}


def test_contamination(spark, docs, texts):
    items = [(1, " ".join(texts[3].split()[4:24]).upper()), (2, "two, WORDS!"), (10, texts[5]), (3, None), (4, "?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.contamination_report(docs, benchmark).collect()}
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            n = min(13, len(own))
            windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))
        assert got[i].contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    assert contamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_similar_groups(docs, texts, n, percent):
    sets = []
    for text in texts:
        words = (text or "").translate(LOWER).encode().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(docs, n, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_long_words_with_mirrored_letters_are_different(spark):
    # Made up for the test: two letters follow each other by the number of ones in their place (Thue-Morse).
    words = ["".join(pair[i.bit_count() % 2] for i in range(n)) for n in (1024, 2048, 4096) for pair in ("ab", "ba")]
    assert len({int(h) for chunk in word_chunks(pa.array(words)) for h in chunk.hashes}) == len(words)
    groups = similar_documents.similar_groups(spark.createDataFrame(enumerate(words), "doc_id long, text string"), n=4, percent=85)
    assert {tuple(r) for r in groups.collect()} == {(i, 1, i) for i in range(len(words))}


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (200, None)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert set(got) == {*range(41), 100, 101}
    assert len({got[i] for i in range(41)}) == 1 and got[100] == got[101] != got[0]


def test_languages(spark):
    """Two made-up languages of different syllables."""
    draw = random.Random(3)
    make = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(draw.randint(3, 40)))
    rows = [(i, make(["ka", "to", "mi"] if i % 2 else ["sch", "en", "ü"]), "a" if i % 2 else "b") for i in range(200)]
    train = spark.createDataFrame(rows[:150] + [(998, None, "a"), (999, "ka", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(train, per_language=60)
    test = spark.createDataFrame([*rows[150:], (997, "123 !", "a"), (998, None, "a")], "doc_id long, text string, lang string")
    got = language.identify_languages(test, model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got if r.doc_id < 900)
    assert [(r.lang_pred, r.score) for r in got if r.doc_id > 900] == [("und", 0.0)] * 2
    nothing = language.fit_language_model(train.limit(0))
    assert {r.lang_pred for r in language.identify_languages(test, nothing).collect()} == {"und"}


def test_mixing(spark):
    rows = [(i, f"text {i:04d}", "big" if i % 10 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    rates = mixing.source_rates(docs, weights)
    assert {r.source: round(r.rate, 3) for r in rates.collect()} == {"big": 0.556, None: 5.0}
    mixed = mixing.mix_sources(docs, rates, seed=5)
    counts = Counter(r.source for r in mixed.collect())
    assert all(abs(counts[s] - 2000) < 6 * math.sqrt(2000) for s in ("big", None))
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7), rates, seed=5).collect())
    assert mixing.mix_sources(docs.limit(0), mixing.source_rates(docs.limit(0))).count() == 0


def test_search(docs, texts):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", t.translate(LOWER))
    counts = {i: Counter(split(t)) for i, t in enumerate(texts) if t is not None}
    found = Counter(w for c in counts.values() for w in c)
    rarity = {w: math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) for w, n in found.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    queries = docs.select(F.col("doc_id").alias("query_id"), "text")
    got = {}
    for r in search.keyword_search(docs, queries, k=5, keywords=1000).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.doc_id, round(r.score, 6)))
    for i, own in counts.items():
        score = {
            j: sum(rarity[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in own if w in c)
            for j, c in counts.items() if own.keys() & c.keys()
        }
        best = sorted(score, key=lambda j: (-round(score[j], 9), j))[:5]
        assert sorted(got.get(i, [])) == [(k + 1, j, pytest.approx(score[j], abs=2e-6)) for k, j in enumerate(best)]


def test_search_asks_for_whole_texts(spark):
    """Made-up texts: the query's rarest words stand nowhere else, its other words do."""
    query = " ".join(f"own{i}" for i in range(12)) + " red green blue"
    rows = [(1, query), (2, "red green blue"), (3, "red green x"), (4, "red y z"), (5, "x y z")]
    found = search.keyword_search(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, query)], "query_id long, text string"))
    assert [r.doc_id for r in found.orderBy("rank").collect()] == [1, 2, 3, 4]


def test_search_counts_each_term_of_a_repeated_query_once(spark):
    """Made-up texts: a query row that stands twice finds what it finds alone."""
    docs = spark.createDataFrame([(1, "red green"), (2, "red blue"), (3, "grey")], "doc_id long, text string")
    query = spark.createDataFrame([(7, "red green")], "query_id long, text string")
    once, twice = (sorted(search.keyword_search(docs, q).collect()) for q in (query, query.union(query)))
    assert once == twice and [r.doc_id for r in once] == [1, 2]


def test_blocks_are_passed_over_only_where_they_cannot_matter(monkeypatch):
    """Made-up texts on four topics, in many blocks: bounds must not lose any of the best."""
    draw = random.Random(3)
    texts = [" ".join(f"t{i % 4}w{int(draw.paretovariate(0.7)) % 3000}" for _ in range(draw.randint(1, 60))) for i in range(900)]
    terms = [set(t.split()) for t in texts]
    words = pa.array(sorted(set().union(*terms)))
    hashes = np.concatenate([c.hashes for c in word_chunks(words, ALPHANUMERIC)])
    rarity = {w.as_py(): math.log(1 + (900 - n + 0.5) / (n + 0.5)) for w in words for n in [sum(w.as_py() in t for t in terms)]}
    order = np.argsort(hashes)
    place = {words[int(i)].as_py(): at for at, i in enumerate(order)}
    asked = [sorted(place[w] for w in t) for t in terms[:90]]
    edges = np.append(0, np.cumsum([len(a) for a in asked]))
    weights = np.array([rarity[words[int(i)].as_py()] for i in order])
    batches = [pa.RecordBatch.from_arrays([pa.array(range(a, a + 300)), pa.array(texts[a : a + 300])], names=["doc_id", "text"]) for a in (0, 300, 600)]

    def found(block):
        monkeypatch.setattr(search, "BLOCK", block)
        (best,) = search._search((pa.array(range(90)), edges, np.concatenate(asked), hashes[order], weights), 30.0, 5)(iter(batches))
        return best.to_pylist()

    # A block of all documents passes over none that matters, as all are scored together.
    assert found(16) == found(1000)


def test_pairs_of_searches_and_documents_are_scored_together(monkeypatch):
    """Made-up texts: pairs in any order and in small portions get the scores of the whole table."""
    monkeypatch.setattr(search, "ADDED", 5)
    texts = ["a b c d e f g h", "a a b", "", "x", "c d x x"]
    words = np.sort(np.concatenate([c.hashes for c in word_chunks(pa.array(list("abcdefghx")), ALPHANUMERIC)]))
    shard = search.Shard(pa.array(texts), words, np.arange(1.0, 10.0), np.full(9, -1), 3.0)
    terms, edges = np.array([0, 1, 2, 5, 3, 8, 0, 1, 2, 3, 4, 5, 6, 7, 8]), np.array([0, 4, 6, 6, 15])
    near = shard.near_scores(np.repeat(np.arange(4), np.diff(edges)), terms, np.full(9, -1), np.full(4, -1.0))
    searches, columns = np.divmod(np.random.default_rng(1).permutation(20), 5)
    exact = shard.exact_scores(searches, shard.order[columns], terms, edges)
    assert exact == pytest.approx(near[searches, columns], abs=1e-4) and exact.max() > 1


def test_token_counts(spark):
    end = token_counts.WORD_END
    pieces = [tuple(p.encode()) for p in ("a", "b", "c", "ab", "abcab", "bca")] + [(*b"ab", end), (end,), (*b"cab", end)]
    whole = set(pieces)
    counter = token_counts.PieceCounter(pieces)
    draw = random.Random(1)
    for _ in range(500):
        word = "".join(draw.choices("abc", k=draw.randint(1, 12)))
        left, n = (*word.encode(), end), 0
        while left:
            left = left[next(k for k in range(len(left), 0, -1) if left[:k] in whole) :]
            n += 1
        assert counter[word] == n
    assert counter["zz"] == 1
    rows = [(1, "AB ab, z", 1), (2, None, 1), (3, "", 1)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, `a.b` int"), pieces)
    assert got.columns == ["doc_id", "text", "a.b", "n_words", "n_tokens"]
    assert [(r.n_words, r.n_tokens) for r in got.collect()] == [(4, 4), (0, 0), (0, 0)]
    assert token_counts.count_tokens(got.limit(0), pieces).isEmpty()


def test_url_reputation(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://A.com/x", "https://m.example.com/en/1?q", "http://www.example.com/en/2#t", "http://xcom/", None, "no host"]
    urls += [f"http://bad.org/{i}" for i in range(30)] + [f"http://good.net/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, i < 36) for i in range(6, 60)] + [(7, None)], "page_id long, bad boolean")
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes, rules, most_bad=0.6).collect()}
    assert [got[i].rule for i in range(6)] == ["com/", "example.com/en/", "www.example.com/en/", None, None, None]
    assert [got[i].verdict for i in range(3)] == ["allow", "block", "allow"]
    assert (got[1].host, got[1].path, got[4].host, got[5].path) == ("m.example.com", "/en/1", "", "")
    assert got[10].verdict == "block" and got[64].verdict == "allow"
    assert url_reputation.judge_urls(pages, outcomes.limit(0), []).where("verdict = 'block'").isEmpty()


def test_main_text(spark):
    """Made-up pages of one site."""
    site = "<html><title>T</title><div>Our site</div><div>{}</div><div>All rights</div>"
    article = "<nav>Menu</nav><article><h1>A &amp; b</h1><p>One <b>two</b>\n three<p>Four<div class='ad'>Buy</div></article><footer>End</footer>"
    pages = [(1, "http://a.b/x/1", site.format("First page")), (2, "http://a.b/x/2", site.format("Second page")),
             (3, "http://c.d/", article), (4, None, None), (5, "http://e.f/", ""), (6, "http://g.h/", "<p>cut &lt; o<")]
    got = {r.page_id: r.main_text for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "First page", 2: "Second page", 3: "A & b One two three Four", 4: "", 5: "", 6: "cut < o<"}


@pytest.mark.parametrize("page, text", [
    ("<body class='single no-sidebar'><article>Text</article></body>", "Text"),
    ("<body class='sidebar'><p>Text</body>", "Text"),
    ("<div class='content with-sidebar'><p>Text</div>", "Text"),
    ("<div class='sidebar'><main>Text<div class='ad'>Buy</div></main></div>", "Text"),
    ("<div class='sidebar'><article>Other</article></div><article>Text</article>", "Text"),
    ("<article><header class='entry-header header'>Head</header>Text</article>", "Head Text"),
    ("One <a title=it's>two</a> three, don't <b>four</b> five", "One two three, don't four five"),
    ("<p title='a > b' data-x=\"c>\">Text", "Text"),
    ("<article><h2 class='banner'>Head</h2><p class='related'>Text</article>", "Head Text"),
    *((f"<article>Text<div class='{name}'>Other</div></article>", "Text")
      for name in ("comment-list", "cookie-banner", "ad-slot", "share-buttons", "site-footer", "main-nav", "post_comments")),
    ("<div class='no-sidebar elementor-widget search-results'>Text</div>", "Text"),
    ("<article><pre>a <span class='hljs-comment'>b</span> <span class='token comment'>c</span></pre></article>", "a b c"),
])
def test_class_names_of_wrappers(page, text):
    lines = main_text.page_lines(page)
    assert " ".join(t for t, _, out in lines if not out) == text


def test_main_text_of_copied_pages(spark):
    """Made-up pages: several copies of each, with columns named like the operator's own."""
    page = "<div>Our site</div><div>{}</div><div>All rights</div>"
    texts = ["First"] * 4 + ["Second"] * 3 + ["Third"]
    rows = [(i, f"http://a.b/x/{i}", page.format(t), "p", t, 1) for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, page string, shared string, `a.b` int")
    got = main_text.extract_main_text(pages)
    assert got.columns == [*pages.columns, "main_text"]
    assert {(r.page_id, r.main_text) for r in got.collect()} == set(enumerate(texts))


def test_pages_with_articles_are_compared_too(spark):
    """Made-up pages of one site, each with its article marked."""
    page = "<div>Our site</div><article>{}</article><div>All rights</div>"
    rows = [(i, f"http://a.b/x/{i}", page.format(text)) for i, text in enumerate(("First", "Second", "Second"))]
    pages = spark.createDataFrame(rows, "page long, url string, html string")
    assert {r.page: r.shared for r in main_text._site_lines(pages).collect()} == {i: [0, 2] for i in range(3)}
    assert {r.page: r.main_text for r in main_text.extract_main_text(pages).collect()} == {0: "First", 1: "Second", 2: "Second"}


def test_licenses(spark):
    rows = [(1, "Some prose.\nreleased under the  MIT license\nMore."), (2, "The license was lost."), (3, None),
            (4, "x\n\nThis work is licensed under the GNU General\nPublic License, version 3.\n\ny")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.licenses for r in got] == [["MIT"], [], [], ["GPL-3.0"]]


def test_each_notice_names_its_own_license(spark):
    """Made-up texts around the usual notices, the extra column's name with a dot."""
    rows = [(i, f"Some tool.\n\n{notice}\n\nIt sorts files.", 1) for i, (_, notice) in enumerate(licenses.TEMPLATES)]
    found = licenses.find_licenses(spark.createDataFrame([*rows, (-1, None, 1)], "doc_id long, text string, `a.b` int"))
    assert found.columns == ["doc_id", "text", "a.b", "licenses", "license_score"]
    assert {r.doc_id: r.licenses for r in found.collect()} == {-1: [], **{i: [name] for i, (name, _) in enumerate(licenses.TEMPLATES)}}
    assert licenses.find_licenses(found.limit(0)).isEmpty()


def test_licenses_amid_other_words(spark):
    comment = "/*\n * Copyright someone\n *\n * " + "\n * ".join(re.findall(r"(?:\S+\s*){1,9}", dict(licenses.TEMPLATES[3:4])["MIT"])) + "\n *\n * The software comes as it is, " + "and so on " * 30 + "\n */\nint x;"
    rows = [(1, "This tool sorts files. Released under the MIT License."), (2, comment),
            (3, "Code: licensed under CC BY-SA 4.0. Words: this work is licensed under the GNU General Public License, version 2. Enjoy."),
            (4, "It was released under the name of another license.")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.licenses for r in got] == [["MIT"], ["MIT"], ["CC-BY-SA-4.0", "GPL-2.0"], []]


def test_pipeline(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "copy"]
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()


def test_repeated_spans_with_any_columns_and_no_rows(spark, docs):
    more = docs.select("*", F.lit(1).alias("places"), F.lit(2).alias("a.b"), F.lit("x").alias("N_words"))
    cut = repeated_spans.remove_repeated_spans(more)
    assert cut.columns == [*docs.columns, "places", "a.b", "n_words", "n_removed", "kept_text"]
    assert cut.select("doc_id", "n_removed").exceptAll(repeated_spans.remove_repeated_spans(docs).select("doc_id", "n_removed")).isEmpty()
    assert repeated_spans.remove_repeated_spans(docs.limit(0)).isEmpty()
