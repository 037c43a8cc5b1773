"""Test that the full article is extracted from a range of HTML layouts. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import row_multiset, generate_text
from tillbook.llm import queries
from tillbook.llm.html_text import extract_main_text

BLOCKS = [
    generate_text(1, 70),
    "Yes.",
    generate_text(2, 40),
    generate_text(3, 90),
    "The end.",
]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS)
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(6))
NOISE = generate_text(9, 25)
COMMENTS = "".join(
    f"<div><b>{generate_text(n, 1)}</b><p>{generate_text(n, 60)}</p></div>"
    for n in range(20, 29)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>Title</h1><p>By <a href=/me>me</a></p></header>{BODY}<footer>{NOISE}</footer>
        </article><section>{COMMENTS}</section></main><aside><p>{NOISE}</p></aside>""",
    "named": f"""<div id=cookieNotice><p>{NOISE}</p></div><div class="page has-sidebar">
        <div class=post><h1>Title</h1>{BODY}<div class=share-buttons>{NOISE}</div></div>
        <div id=comments>{COMMENTS}</div><div class=sidebar><p>{NOISE}</div></div>""",
    "nameless": f"""<div><ul>{LINKS}</ul></div><div>{NOISE}</div><div><h1>Title</h1>{BODY}</div>
        <div>{COMMENTS}</div><div><p>{NOISE}</p></div>""",
    "obscure classes": f"""<div class=a1><ul>{LINKS}</ul></div><div class=b2><h1>Title</h1>
        <div class=c3>{BODY}</div></div>
        <div class=d4>{COMMENTS.replace("<div", "<div class=e5")}""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<td><p>{NOISE}
        <tr><td colspan=3>{NOISE}</table>""",
    "bare": f"<ul>{LINKS}</ul><h1>Title</h1>{BODY.replace('</p>', '')}<ul>{LINKS}</ul>",
    "breaks": f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{'<br> <br/>'.join(BLOCKS)}</div>",
    "sections": "<div><h1>Title</h1>"
    + "".join(
        f"<section><p>{block}</section><div class=ad>{NOISE}</div>" for block in BLOCKS
    ),
    "divisions": f"<ul>{LINKS}</ul><div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div>",
    "insert": f"<div><h1>Title</h1>{BODY.replace('<p>Y', f'<div class=x>{NOISE}</div><p>Y')}</div>",
    "wrapped quote": f"<div><h1>Title</h1>{BODY.replace('<p>Yes.</p>', '<div><p>Yes.</div>')}",
    "page in a form": f"""<form><ul>{LINKS}</ul><div><h1>Title</h1>{BODY}</div></form>
        <form><p>{NOISE}<button>Send</button></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_including_short_paragraphs(layout):
    page = f"<html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n\n") == ["Title", *BLOCKS]


def test_includes_lead_paragraph_between_title_and_body():
    page = (
        f"<div><h1>Title</h1><p>{NOISE}</p><div>{BODY}</div></div><div>{COMMENTS}</div>"
    )
    assert extract_main_text(page).split("\n\n") == ["Title", NOISE, *BLOCKS]


def test_converts_article_markup_to_plain_text():
    page = """<article><h2> Fish &amp;\n chips&#33;</h2><p>un<b>break</b>able<br>line <a href=x>link
        </a> &lt;p&gt;<script>var a = "</p>";</script><!-- note --><span hidden>no</span>
        <ul><li>one<li>two</ul><pre>a\n  b</pre><div style="display: none">no</div>tail"""
    blocks = ["Fish & chips!", "unbreakable line link <p>", "one", "two", "a b", "tail"]
    assert extract_main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
        ("<![broken]><p>kept</p></div></div><script>never closed", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>long</p>" * 100_000, "\n\n".join(["long"] * 100_000)),
    ],
    ids=["empty", "plain", "no article", "broken", "deep", "long"],
)
def test_handles_edge_case_pages(page, text):
    assert extract_main_text(page) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&#;![-x ", *re.findall("<[^>]*>", LAYOUTS["semantic"])])
    )
)
def test_normalizes_whitespace_in_malformed_html(parts):
    for block in extract_main_text("".join(parts)).split("\n\n"):
        assert block == " ".join(block.split())


def test_extracts_article_element_from_sample_pages(spark, sample_shop):
    expected = []
    for page in pq.read_table(f"{sample_shop}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert row_multiset(
        queries.page_texts(spark, sample_shop).collect()
    ) == row_multiset(expected)
