"""Held-out accuracy of the toxicity classifier, and main texts of small pages."""

from __future__ import annotations

import time

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, words
from tidewater.llm import page_text, toxicity


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame([(k, words(k, 60) + (" nastyword" + "abcd"[k % 4] if k % 10 == 0 else "")) for k in range(1200)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(0, 1200, 2)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    held = [r for r in toxicity.score_toxicity(docs, labels).collect() if r.held_out]
    assert len(held) > 200 and sum(r.predicted == (r.doc_id % 10 == 0) for r in held) >= 0.98 * len(held)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and not any(r.doc_id % 10 == 0 for r in kept.collect())


def test_words_rare_in_the_fitted_texts_count(spark):
    terms = ["zuxone", "yivtwo", "xoqthree", "wurfour", "vozfive"]  # made up for the test
    docs = spark.createDataFrame([(k, words(k, 20) + (" " + terms[k // 10 % 5] if k % 10 == 0 else "")) for k in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(2000)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, max_toxic=15, max_unlabelled=300)
    scores = [r.score for r in toxicity.with_scores(spark.createDataFrame([(t,) for t in ["", *terms]], "text string").coalesce(1), model).collect()]
    assert sum(score > scores[0] for score in scores[1:]) >= 4


def test_documents_may_have_columns_of_any_name(spark):
    docs = spark.createDataFrame([(k, words(k, 30) + (" nastyword" if k % 10 == 0 else ""), k, k, k) for k in range(400)], "doc_id long, text string, toxic long, _id long, held long")
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(400)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and sorted(r.toxic for r in kept.collect()) == [k for k in range(400) if k % 10]
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    rows = documents(spark, odd_texts())
    scored = toxicity.score_toxicity(rows, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len(scored) == len(odd_texts()) and all(r.predicted == 0 and 0 <= r.score <= 1 for r in scored)


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav>
<script>var a = "<p>no</p>";</script><article><h1>Title &amp; {0}</h1><p>First <b>bold {0}</b>
 line<br>next<p>Second {0}</p><form><p>Sign up</p></form><p>Please recommend us</p></article>
<div class="reader comments"><p>nice {0}</p></div><!-- <p>hidden</p> --><footer>&copy; {0}</footer></body></html>"""


def test_page_text(spark):
    pages = [(k, f"https://a.example/{k}", PAGE.format(k)) for k in range(12)]
    pages += [(20, None, None), (21, "x", ""), (22, "http://b.example", "just text &lt;b&gt; <br> more"), (23, "http://b.example/cut", "<article><p>Cut <a hre"), (23, "http://b.example/cut", "<article><p>Cut <a hre")]
    got = {r.page_id: r for r in page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    # The last sentence is the same on all pages of the host, but it is part of the article.
    assert got[3].text == "Title & 3\nFirst bold 3 line next\nSecond 3\nPlease recommend us" and got[3].n_chars == len(got[3].text)
    assert (got[20].text, got[21].text, got[22].text, got[23].text) == ("", "", "just text <b> more", "Cut")
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def main_texts(spark, pages: list[str | None]) -> list[str]:
    rows = spark.createDataFrame([(k, f"https://c.example/{k}", page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_text.extract_pages(rows).orderBy("page_id").collect()]


def test_template_is_found_whatever_the_first_page_is(spark):
    plain = [f"<div class=top><p>All rights are ours</p></div><div class=text><p>Story {k}</p></div>" for k in range(12)]
    other = [f"<section><div><p>Ask us</p></div><h2>Question {k}</h2></section>" for k in range(20)]
    for first in (None, "", "<div class=to", "<section><h2>Other</h2></section>"):
        got = main_texts(spark, [first, *plain, *other])
        assert got[1:] == [*(f"Story {k}" for k in range(12)), *(f"Question {k}" for k in range(20))]


def test_copies_of_an_article_are_not_template(spark):
    page = "<div><p>Write to us</p></div><div><h1>{0}</h1><p>Text of {0}</p><p>Printed in town</p></div>"
    got = main_texts(spark, [page.format("one")] * 15 + [page.format(name) for name in ("two", "three", "four")])
    assert got == ["one\nText of one"] * 15 + [f"{name}\nText of {name}" for name in ("two", "three", "four")]
    assert main_texts(spark, [page.format("one")] * 3) == ["Write to us\none\nText of one\nPrinted in town"] * 3


def test_articles_keep_what_they_share(spark):
    page = "<div>Our paper</div><article><h1>{1}</h1><h2>Background</h2><p>Text {0}</p></article>"
    got = main_texts(spark, [page.format(k, "Same title" if k < 4 else k) for k in range(5)])
    assert got == [f"{'Same title' if k < 4 else k}\nBackground\nText {k}" for k in range(5)]


def test_articles_in_oddly_named_frames(spark):
    frame = "<div class='{0}'><p>Follow us</p><article><h1>News</h1><p>Text</p><div class='social-links'><p>Like it</p></div></article></div><p>More</p>"
    names = ("widget", "share", "social-news", "sidebar", "reader comments")
    for name, text in zip(names, ["News\nText"] * 3 + ["More"] * 2):
        assert main_texts(spark, [frame.format(name)]) == [text]
    assert main_texts(spark, ["<article><p>Text</p></article><aside><article><p>Other news</p></article></aside>"]) == ["Text"]


def test_broken_pages_take_linear_time():
    for page in ("<a " * 300_000, "<p>Text</p>" + "<a href='" * 100_000, "<p>Text</p> > " + "<a" * 300_000, "<p>Text</p><!-- > " + "<a" * 300_000):
        began = time.process_time()
        texts = [text for _, text in page_text.parse(page)[1]]
        assert time.process_time() - began < 5
        assert texts[:1] == (["Text"] if page.startswith("<p>") else [])


def test_small_hosts_have_templates_too(spark):
    page = "<div><p>All rights are ours</p></div><div><p>Story {0}</p></div>"
    for n in (2, 9):
        assert main_texts(spark, [page.format(k) for k in range(n)]) == [f"Story {k}" for k in range(n)]


def test_tree_matching_keeps_order():
    tree = lambda page: page_text.parse(page)[0]
    a, b = tree("<div><h1>x</h1><p>1</p><ul></ul><p>2</p></div>"), tree("<div><p>1</p><p>2</p><h1>x</h1></div>")
    page_text.shape(a), page_text.shape(b)
    size, pairs = page_text.match(a, b)
    assert size == len(pairs) == 4
    assert [x.tag for x, _ in pairs].count("p") == 2


def test_jobs_run_on_dirty_tables(spark, odd_dir):
    tokens = corpus_pipeline.run(spark, odd_dir)
    assert tokens.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"] and tokens.count() > 0
