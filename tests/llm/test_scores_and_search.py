"""Quality rules, nearest vectors and page texts."""

import time
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm.nearest_vectors import hilbert_keys, nearest
from ledgerline.llm.page_text import extract_pages, main_text, name_weights
from ledgerline.llm.quality_rules import score_quality
from tests.llm.conftest import PROSE

# Weights before any page was seen.
NO_PAGES = name_weights(Counter(), Counter())


def test_rules_tell_held_out_noise_from_prose(spark):
    # Made-up documents: prose is labelled good, the same word over and over is labelled bad.
    docs = spark.createDataFrame([(n, f"{PROSE[n % 6]} {n}" if n % 3 else f"w{n} " * 60) for n in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(300)] + [(1, None), (5000, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    held_out = [r for r in got.values() if r.held_out and r.doc_id < 300]
    assert len(got) == 302 and len(held_out) > 30 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held_out]) > 0.95
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_nearest_vectors_against_all(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8)).round(3)
    vectors[100:160] = vectors[100]  # equal vectors: ties go to smaller ids
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())] + odd, "vec_id long, embedding array<double>")
    found = nearest(table, query_every=20, k=5).toPandas()
    hits = []
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(600), -scores.round(12))) if i != query][:5]
        got = found[found.query_id == query].sort_values("rank")
        assert got["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(got.score, scores[got.vec_id])
        hits.append(len(set(best) & set(got.vec_id)) / 5)
    assert np.mean(hits) >= 0.9 and found.query_id.nunique() == 30
    assert nearest(table.limit(0), query_every=20).count() == 0


@pytest.mark.parametrize("distinct", [2, 15, 21, 90])
def test_few_distinct_vectors_still_have_all_their_neighbours(spark, distinct):
    vectors = np.random.default_rng(3).normal(size=(distinct, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest(table, query_every=1).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(distinct), min(20, distinct - 1))


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a> <a href=/b>More pages</a></nav>
<div class="cookie-notice">We use cookies on this site, accept them all.</div>%s<aside><p>Other stories that you may like to read now</p></aside>
<form><label>Your address</label><input name=q></form><div id="comments"><p>I liked this very much, thank you for writing it.</p></div>
<footer>&copy; 2024 Some Company</footer></body></html>"""
BODY = """<h1>Caf&eacute;  news</h1><p>First <b>bold</b> words&nbsp;&amp;
 more.<p>Second part<br>of it.</p><div class=ad>Buy now</div><script>var a = "</p>";</script><ul><li>one</li><li>two</li></ul>"""


def test_main_text_without_its_surroundings(spark):
    pages = spark.createDataFrame([(1, PAGE % f"<article>{BODY}</article>", "x"), (2, PAGE % f"<div>{BODY}</div>", "y"), (3, None, None), (4, "", "z"),
                                   (5, "plain words only", "w"), (6, "<p>unclosed <b>tags", "v")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    text = "Café news\n\nFirst bold words & more.\n\nSecond part of it.\n\none\n\ntwo"
    assert got == {1: text, 2: text, 3: "", 4: "", 5: "plain words only", 6: "unclosed tags"}
    assert extract_pages(pages.limit(0)).count() == 0


def test_text_goes_on_after_a_self_closed_drawing():
    source = '<article><p>Words before the icon.</p><svg class="icon"/><p>Words between both.</p><math /><p>Words after the formula.</p></article>'
    assert main_text(source, NO_PAGES) == "Words before the icon.\n\nWords between both.\n\nWords after the formula."


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><article>%s</article></body>', '<div class="post comments-open"><article>%s</article></div>',
    '<article class="post comments-open">%s</article>', '<body class="has-sidebar"><div class="no-comments">%s</div></body>'])
def test_names_around_the_whole_story_do_not_drop_it(page):
    story = "<p>The first part of the story has some words.</p><section id=discussion><p>Its discussion has a few more words than that.</p></section>"
    source = page % story + '<div class="comments"><p>Nice to read, thank you.</p></div>'
    want = "The first part of the story has some words.\n\nIts discussion has a few more words than that."
    assert main_text(source, NO_PAGES) == want


def test_a_story_in_two_articles_keeps_the_text_between_them():
    parts = ["The story begins here with a few words.", "Between its parts stands some text that no element marks.", "The story ends here with a few words."]
    source = "<article><p>%s</p></article><p>%s</p><article><p>%s</p></article>" % tuple(parts)
    assert main_text(source, NO_PAGES) == "\n\n".join(parts)


def laid_out(heading, *paragraphs):
    """A page whose heading and story stand deep inside other elements."""
    menu = "<nav><ul>" + "<li><a href='/x'>menu</a></li>" * 5 + "</ul></nav>"
    return f"<html><body>{menu}{'<div>' * 8}<h1>{heading}</h1>{'<div>' * 4}{''.join(paragraphs)}{'</div>' * 12}<footer>legal text</footer></body></html>"


def test_short_headings_stay():
    story = "word " * 40
    for heading in ("Floods", "River floods", "Big river floods"):
        assert main_text(laid_out(heading, f"<p>{story}</p>"), NO_PAGES) == f"{heading}\n\n{story.strip()}"


def test_adverts_named_on_any_element_go():
    story = "<p>" + "word " * 40 + "</p>"
    adverts = '<p class="advert">Buy this.</p>', '<p>One <span class="ad">buy <span>this</span> now</span> two.</p>', '<div class="adSlot">Buy that.</div>'
    want = ["Floods", "word " * 39 + "word", "One two.", "word " * 39 + "word"]
    assert main_text(laid_out("Floods", story, *adverts, story), NO_PAGES).split("\n\n") == want


def test_broken_tags_take_linear_time():
    for source in ("<a " * 350_000, '<a "' * 300_000, "<a '>\" " * 150_000, "<p class='x'" * 90_000 + ">", "<" * 1_000_000):
        start = time.perf_counter()
        main_text(source, NO_PAGES)
        assert time.perf_counter() - start < 3
