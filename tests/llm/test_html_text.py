"""The main text of made-up web pages: what is article text, what a site repeats, and markup that is broken or very deep."""

from __future__ import annotations

import time

import pytest

from blotter.llm.html_text import blocks, main_text, page_texts

SCHEMA = "page_id long, url string, html string"


def shown(html: str) -> list[str]:
    return [t for t, _ in blocks(html)]


def texts(spark, pages: list[str], **options) -> list[str]:
    rows = spark.createDataFrame([(i, "http://h.org/", p) for i, p in enumerate(pages)], SCHEMA)
    return [r.text for r in main_text(rows, **options).orderBy("page_id").collect()]


def test_headings_stay_above_different_texts(spark):
    recipes = [f"<article><h1>Cake {i}</h1><h2>Ingredients</h2><ul><li>Flour {i}</li></ul><h2>Cookies</h2><p>We use them</p></article>" for i in range(8)]
    assert texts(spark, recipes) == [f"Cake {i}\nIngredients\nFlour {i}" for i in range(8)]


def test_prose_named_for_its_looks_stays():
    page = "<article><header><h1>Title</h1><span>By someone</span></header><h2 class='entry-header'>Part</h2><p class='search-results'>Text</p><p class='advert'>Buy</p></article>"
    assert shown(page) == ["Title", "Part", "Text"]


@pytest.mark.parametrize("few", [0, 1000])
def test_blocks_on_all_pages_go_beside_longer_ones(spark, few):
    pages = [f"<div>A long notice that is on all of the pages</div><p>Story {i}</p><div>Copyright line</div>" for i in range(12)]
    assert texts(spark, pages, few=few) == [f"Story {i}" for i in range(12)]


def test_several_articles_and_nested_marks():
    page = "<main><article>One<aside>no</aside></article><article>Two<div class='share'><p>no</p></div></article></main><article>Three</article><p>no</p>"
    assert shown(page) == ["One", "Two", "Three"]
    assert shown("<div class='sidebar'><p>short</p></div><div class='menu'><div class='promo'><p>The longest text</p></div></div>") == ["The longest text"]


def test_quotes_and_open_tags():
    assert shown("<p title='a > b'>One</p><p it's>Two</p><p class=\"x>Three</p><p>Four</p>") == ["One", "Two", "Three", "Four"]
    assert shown("<!-- <p>no</p> --><p>1 < 2<!-- open <p>no</p>") == ["1 < 2"]
    assert shown("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>") == ["a", "b", "c", "d"]


@pytest.mark.parametrize(
    "part", ["<a", "<a<a>", '<a =">', "<div>", "<div>x</p>", "<div class=ad>x", "<p>x<b>", "<article><nav>", "<!<!", "<script", "</b", "<i><p>x"], ids=repr
)
def test_broken_markup_takes_linear_time(part):
    def seconds(n: int) -> float:
        begun = time.process_time()
        blocks(part * n)
        return time.process_time() - begun

    # Sixteen times the length would take 256 times as long if the time grew with its square.
    assert seconds(16_000 * 6 // len(part) + 1) < 60 * max(seconds(1000 * 6 // len(part) + 1), 0.005)


def test_stored_pages_with_clashing_columns_and_empty_tables(spark, tmp_path):
    rows = spark.createDataFrame([(1, "http://h.org/", "<p>a&#233;  b</p>"), (1, None, None), (2, "x", "")], SCHEMA)
    rows.selectExpr("*", "1 AS row", "2 AS host", "3 AS blocks", "4 AS text").write.parquet(f"{tmp_path}/pages.parquet")
    got = page_texts(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == [(1, "", 0), (1, "aé b", 4), (2, "", 0)]
    assert main_text(rows.limit(0)).collect() == []
