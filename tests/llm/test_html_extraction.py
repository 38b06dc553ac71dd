"""Main texts of pages whose markup is unusual, broken or very deep. All pages are made up."""

import time

import pytest
from pyspark.sql import functions as F

from deskrecon.llm import html_extraction

STORY = "<h1>Title</h1><p>" + "The story goes on and on. " * 12 + "</p><p>The end.</p>"
TEXT = "Title\n" + " ".join(["The story goes on and on."] * 12) + "\nThe end."
NOISE = "<nav><a href=/>Home</a> <a href=/b>More</a></nav>"


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("wrapper", [
    "div style='overflow: hidden'", "div aria-hidden=false", "div data-id='search'", "div class='content no-sidebar'", "div class=has-comments",
    "form action=/", "div class='page-with-sidebar'", "div id=comments-page", "div title=it's", "section class='promo'",
])
def test_wrappers_keep_their_article(wrapper, tag):
    page = f"<body>{NOISE}<{wrapper}><{tag}>{STORY}</{tag}></{wrapper.split()[0]}><footer>it's us</footer></body>"
    assert html_extraction.main_text(page, {}) == TEXT


def test_long_comments_stay_out():
    comments = "<div id=comments>" + "<article>I think that it is so.</article>" * 30 + "</div>"
    assert html_extraction.main_text(f"<body><article>{STORY}</article>{comments}</body>", {}) == TEXT
    assert html_extraction.main_text(f"<body><div>{STORY}</div>{comments.replace('article', 'p')}</body>", {}) == TEXT


def test_quotes_lose_no_text():
    page = f"<article><p title=it's>One</p><p class='x>Two</p><p>Three isn't lost</p>{STORY}</article>"
    got = html_extraction.main_text(page, {}).split("\n")
    assert got[0] == "One" and got[-3:] == TEXT.split("\n")


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div><p>x ", "</b>", "<li>x<div>", "<b =' ", "&", "<nav>", "<", "<!-- "])
def test_time_grows_in_line_with_length(part):
    def seconds(n):
        page = f"<article>{STORY}" + part * n + '"'
        start = time.process_time()
        html_extraction.main_text(page, {})
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 12 * max(seconds(10_000), 0.02)


def test_pages_table(spark, tmp_path):
    pages = [(1, "u", f"<body>{NOISE}<article>{STORY}</article></body>"), (2, None, None), (None, "u", ""), (1, "u", "<p>short"), (5, "v", "plain")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = html_extraction.extracted_pages(spark, str(tmp_path))
    assert sorted((r.text, r.n_chars) for r in got.collect()) == [("", 0), ("", 0), (TEXT, len(TEXT)), ("plain", 5), ("short", 5)]
    empty = spark.createDataFrame([], "page_id bigint, html string")
    assert html_extraction.learn_weights(empty) == {}
    assert empty.select(html_extraction.extracted(F.col("html"), {})).count() == 0
