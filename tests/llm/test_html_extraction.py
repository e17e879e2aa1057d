import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stowline.llm.html_extraction import extract_main_text, extract_main_blocks
from stowline.llm.queries import page_texts
from tests.llm.corpus import make_documents, random_text
from tests.llm.layouts import STYLES, random_page
from tests.support import assert_rows_equal, read_table

PAGE_SCHEMA = "page_id long, url string, html string"
A, B, C, NOISE = (f"{random_text(20, n)}, {random_text(20, -n)}." for n in range(1, 5))
ARTICLE_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
FRAGMENTS = "< > / = ' <p> </p> <a> <td> <article> </div> <div> & x ,".split()
LINK_HTML = f"<a href='/'>{NOISE}</a>"
LINK_LIST_HTML = "<ul>" + f"<li>{LINK_HTML}" * 6 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header><p>{NOISE}</header><nav>{LINK_LIST_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{NOISE}",
        f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved</div>",
        f"<div>{ARTICLE_HTML}</div><section id='comments'>"
        + f"<article><p>{NOISE}</article>" * 20,
        f"<article>{ARTICLE_HTML}</article><div>"
        + f"<div><b>Ann</b><p>{NOISE}</div>" * 30
        + "</div>",
        f"<div id=x><h1>{A}</h1><p>{B}<p>{C}</div><div id=y>"
        + f"<div><p>{NOISE}</div>" * 30,
        f"<article><p>{A}<div class='adSlot'>{NOISE}</div><p>{B}{LINK_LIST_HTML}<p>{C}<form><p>{NOISE}",
        f"<div class=part><p>{A}<p>{B}</div><aside>{NOISE}</aside><div class=part><p>{C}</div>",
        f"<article><section><p>{A}<p>{B}</section><div><blockquote>{C}</div></article>",
        f"<main>{ARTICLE_HTML}<div><h3>3 Comments</h3><div><p>{NOISE}</div></div></main>",
        f"<div><h1>{A}</h1><p>{B}</div><div class=entry-body><p>{C}</div><div><p>{NOISE}</div>",
        f"<div class=header>{NOISE}</div><div><p>{A}<h2 class=section-header>{B}</h2><p>{C}</div>",
        f"<div class=col-8>{ARTICLE_HTML}</div><div class=col-4><p>{NOISE}</div>",
        f"<div class=col><div>{ARTICLE_HTML}</div></div><div class=col><p>{NOISE * 2}<ul><li>{LINK_HTML}</div>",
        f"<div><h1>{A}</h1><div><div><p>{B}<p>{C}</div><div>{LINK_HTML}</div></div></div><div>{NOISE}",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<form><div class='page has-sidebar'><main>{ARTICLE_HTML}</main><div class=sidebar>{NOISE}</div>",
        f"<div><p>{A}<span hidden>x</span><p style='display: none'>{NOISE}<p>{B}<ul><li>{C}</ul>",
        f"<title>x</title><script>'</p><p>{NOISE}'</script><!-- <p>{NOISE} -->{ARTICLE_HTML}<style>a{{",
        f"<div class=cookie-notice><p>{NOISE}</div><div title='a > b'>{ARTICLE_HTML}</div><a href='cut",
    ],
    ids=lambda page: re.sub(r"(?<=>)[^<]+", "", page)[:50],
)
def test_extracts_main_content_from_varied_layouts(page):
    assert extract_main_blocks(page) == [A, B, C]


@pytest.mark.parametrize("style", STYLES)
def test_extraction_is_exact_for_nearly_all_generated_pages(style):
    pages = [random_page(style, seed) for seed in range(1000, 1500)]
    assert sum(
        extract_main_blocks(page.html) == page.blocks for page in pages
    ) >= 0.98 * len(pages)


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    paragraph = " a<b>b</b>\n c<br>&amp;lt; 1 < 2 <a href=x>&#x41;</a>"
    page = f"<article><H1>T&iacute;tle</H1><p>{paragraph}<p>Hi"
    assert extract_main_blocks(page) == ["Títle", "ab c &lt; 1 < 2 A", "Hi"]


def test_selects_first_container_on_tie():
    assert extract_main_blocks(
        "<div id=post><p>one</div><div id=story><p>two</div>"
    ) == ["one"]


@pytest.mark.parametrize(
    "part", ["<div>", "<b>", "</i>", "<a ", "<!--", "<p x='", "&#1", "9", "<li>"]
)
def test_pathological_pages_are_parsed_in_linear_time(part):
    assert extract_main_blocks(
        f"<article>{ARTICLE_HTML}</article>&#{part * 100_000}"
    ) == [A, B, C]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    assert all(extract_main_blocks("".join(fragments)))


def test_preserves_edge_case_rows_and_does_not_truncate_long_pages(spark):
    rows = [(None, None, None), (1, "u", ""), (2, "u", f"<nav>{LINK_LIST_HTML}")]
    rows += [(3, "u", ARTICLE_HTML * 2000)] * 2
    expected = [
        (None, None, []),
        (1, "u", []),
        (2, "u", []),
        *[(3, "u", [A, B, C] * 2000)] * 2,
    ]
    assert_rows_equal(
        extract_main_text(make_documents(spark, rows, PAGE_SCHEMA)), expected
    )
    assert extract_main_text(make_documents(spark, [], PAGE_SCHEMA)).isEmpty()


def test_query_extracts_article_text_from_sample_pages(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    texts = [
        (*keys, extract_article_text(page))
        for *keys, page in read_table(medium_dir, "pages")
    ]
    assert_rows_equal(
        page_texts(spark, medium_dir), [(*row, len(row[2])) for row in texts]
    )
