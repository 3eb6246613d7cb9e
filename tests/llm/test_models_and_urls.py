"""Learned scores on held-out texts, page text, and URL lists; all texts are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillwise.llm.html_text import PageTree, block_text, extract_text, learn_content_model
from tillwise.llm.quality import QuadraticDiscriminant, document_statistics, good_documents, quality_scores
from tillwise.llm.toxicity import toxicity_scores
from tillwise.llm.url_filters import filter_urls

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(2000)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n)).capitalize() + "."


def test_quality_on_texts_not_learned_from(spark):
    junk = lambda i: [prose(60).upper().replace(" ", "!! "), prose(60).replace(" ", "### "), "same again " * 40][i % 3]
    rows = [(i, junk(i) if i % 5 == 0 else prose(RNG.randint(5, 200)), int(i % 5 != 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    features = document_statistics(docs)
    model = QuadraticDiscriminant.fit(features.join(docs.where("doc_id < 400").select("doc_id", "label"), "doc_id"))
    scores = {r.doc_id: r.score for r in quality_scores(features, model).collect()}
    assert sum((scores[i] >= 0.5) == label for i, _, label in rows[400:]) >= 195
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000), (None, "\n")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_scores(document_statistics(odd), model).collect())
    assert good_documents(docs, model, 0.5).schema == docs.schema
    assert QuadraticDiscriminant.fit(features.join(docs.select("doc_id", F.lit(1).alias("label")), "doc_id")) is None


def test_toxicity_on_texts_not_learned_from(spark):
    insults = ["zorgling", "quazzle", "vrumpfish"]  # invented words that only toxic rows use
    def text(toxic):
        words = prose(60).split()
        return " ".join(w for word in words for w in ([word, "you", RNG.choice(insults)] if toxic and RNG.random() < 0.1 else [word])) + (" quazzle" if toxic else "")
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(500)]
    docs = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, features int")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 350], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels, trees=5).collect()}
    assert len(scores) == 502 and sum((scores[i] >= 0.5) == label for i, _, label in rows[350:]) >= 145
    assert {r.score for r in toxicity_scores(docs, labels.where("label = 0")).collect()} == {0.0}
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_page_text(spark):
    page = ('<body><nav><ul>{}</ul></nav><div class="cookie-notice"><p>{}</p></div><article><h1>{}</h1>{}</article>'
            '<div id="comments"><p>{}</p></div><footer>{}</footer>')
    menu = lambda: "".join(f"<li><a href='/'>{w}</a>" for w in RNG.choices(WORDS, k=5))
    def labelled():
        lines = [prose(RNG.randint(2, 60)) for _ in range(RNG.randint(1, 8))]
        return page.format(menu(), prose(12), lines[0], "".join(f"<p>{x}</p>" for x in lines), prose(30), prose(5)), "\n".join([lines[0], *lines])
    model = learn_content_model(spark.createDataFrame([labelled() for _ in range(60)], "html string, main_text string"))
    held = [labelled() for _ in range(40)]
    odd = [(None, ""), ("", ""), ("<article><p>A &amp; B&eacute;<script>x = '</p>'</script>\n c<p>last<b", "A & Bé c\nlast")]
    pages = spark.createDataFrame([(i, None, html) for i, (html, _) in enumerate([*held, *odd])], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages, model).collect()}
    assert [got[i] for i in range(len(got))] == [text for _, text in [*held, *odd]]


def test_a_head_ends_where_the_page_begins():
    shown = lambda html: [block_text(node) for node in PageTree(html).nodes if node.words]
    head = "<html><head><meta charset=utf-8><title>No</title><noscript><img><p>No</noscript><style>p {}</style>\n"
    for rest in ("</head><body><p>Text", "<body><p>Text", "<p>Text", "<img><p>Text", "Text", "<body>Text</head>"):
        assert [text for text in shown(head + rest) if text] == ["Text"]


def test_captures_see_the_lists_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame([
        ("bad", "evil.example", day(5), True), ("bad", "evil.example", day(10), False), ("bad", "evil.example", day(20), True),
        ("spam", "ok.example/ads", day(1), True), ("spam", "evil.example", day(21), True), (None, "x.example", day(1), True)],
        "list string, entry string, changed_at timestamp, listed boolean")
    cases = [("http://www.Evil.example:80/a", 4, None), ("http://evil.example", 5, ["bad"]), ("http://evil.example", 10, None),
             ("https://u@a.b.evil.example/?q", 25, ["bad", "spam"]), ("http://notevil.example", 25, None), ("http://ok.example/ads/1?x", 3, ["spam"]),
             ("http://ok.example/adshop", 3, None), ("no url", 3, None), (None, 3, None), ("http://x.example/", 3, None)]
    captures = spark.createDataFrame([(i, url, day(n), "clash") for i, (url, n, _) in enumerate(cases)],
                                     "capture_id long, url string, fetched_at timestamp, entry string")
    got = {r.capture_id: r for r in filter_urls(captures, changes).collect()}
    assert [got[i].lists for i in range(len(cases))] == [lists for *_, lists in cases]
    assert all(r.blocked == (r.lists is not None) for r in got.values())


def test_entries_are_read_like_urls(spark):
    day = dt.datetime(2024, 1, 1)
    entries = ["slash.example/de/2137/", "Dot.example./a", "double.example//a//b", "host.example/"]
    urls = ["http://slash.example/de/2137/", "http://slash.example/de/2137", "http://dot.example/a/x", "http://double.example/a/b",
            "http://www.host.example", "http://slash.example/de/21", "http://double.example/a"]
    changes = spark.createDataFrame([("bad", entry, day, True) for entry in entries], "list string, entry string, changed_at timestamp, listed boolean")
    captures = spark.createDataFrame([(i, url, day) for i, url in enumerate(urls)], "capture_id long, url string, fetched_at timestamp")
    assert sorted(r.capture_id for r in filter_urls(captures, changes).where("blocked").collect()) == [0, 1, 2, 3, 4]
