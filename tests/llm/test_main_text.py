"""Tests for main text extraction. All pages defined here, even malformed ones, are synthetic."""

import html
import random
import re

import pytest

from shelfrank.llm import queries
from shelfrank.llm.main_text import _extract_page_text, extract_main_text
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

RNG = random.Random(0)
A, B, C, NOISE = (prose(RNG, num_words) for num_words in (70, 45, 25, 12))
LINKS = "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(8))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav><ul>{LINKS}</ul></nav><main><article>
        <header><h1>Title</h1></header><p>{A}<aside>{NOISE}</aside><p>{B}<p>{C}</article>
        <section id="comments"><article><p>{A}<p>{A}<p>{A}</article></section></main>
        <form><p>{NOISE}<input></form><footer>{NOISE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieBar">{NOISE}</div><div class="post">
        <h1>Title</h1><div class="body"><p>{A}</p><div class="ad-slot">{NOISE}</div><p>{B}</p>
        <p hidden>{NOISE}</p><p>{C}</p></div></div><div id="sidebar"><p>{B}</p></div></div>""",
    "unnamed": f"""<div><ul>{LINKS}</ul></div><div>{NOISE}</div><div><h1>Title</h1><p>{A}</p>
        <ul>{LINKS}</ul><p>{B}</p><p>{C}</p></div><div>{NOISE} <a href="/">Home</a></div>""",
    "sections": f"""<ul>{LINKS}</ul><div><h1>Title</h1><section><p>{A}</p><p>{B}</p></section>
        <section><p>{C}</p></section></div><div>{NOISE}</div>""",
    "table": f"""<form><table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{A}<br> <br>{B}<br><br>{C}
        <tr><td>{NOISE}</table></form>""",
    "bare": f"<title>Site</title><h1>Title</h1><p>{A}<script>'</p>'</script><p>{B}<!-- x --><p>{C}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert _extract_page_text(LAYOUTS[layout]).split("\n\n") == ["Title", A, B, C]


def test_extracts_article_blocks_from_sample_pages(spark, sample_data):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    data_dir = str(sample_data / "sf0.1")
    pages = collect_rows(spark.read.parquet(f"{data_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


def test_handles_empty_malformed_deeply_nested_and_long_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav><style>p {}</style>": "",
        "plain  &lt;text&gt;\n&amp;amp; &#x1F600;": "plain <text> &amp; \N{GRINNING FACE}",
        "</div><p>un<b>closed <a href=x>link</a><br>on</i><![odd]><p>": "unclosed link on",
        "<p>&#" + "9" * 5_000 + "; stays": "\N{REPLACEMENT CHARACTER} stays",
        "<div>" * 20_000 + "deep": "deep",
        "<p>line" * 20_000: "\n\n".join(["line"] * 20_000),
    }
    pages = create_df(spark, "html string, text int", [(page, 1) for page in cases] * 2)
    extracted = extract_main_text(with_conflicting_columns(pages))
    assert_same_rows(extracted.select("html", "text"), [*cases.items()] * 2)
