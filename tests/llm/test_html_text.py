"""Test article extraction across HTML layouts, using synthetic and sometimes malformed pages."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bestiary.llm.html_text import extract_main_text, main_text
from bestiary.llm.queries import page_texts
from tests.llm.corpus import read_sample_rows
from tests.support.tables import create_df, rows_of

FIRST_PARAGRAPH = (
    "The marsh, which floods each spring, is home to newts, herons and a few otters."
)
SECOND_PARAGRAPH = (
    "Walkers should keep to the boards, since the ground gives way without warning."
)
UNRELATED_PARAGRAPH = (
    "Somebody else wrote this sentence, at some length, and it is no part of the story."
)
LINKS = "".join(
    f'<li><a href="/{n}">Another story that you may like, number {n}</a>'
    for n in range(6)
)
BODY = f"<h1>Marsh</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"Marsh {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"

LAYOUTS = {
    "tags": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}
        <aside><p>{UNRELATED_PARAGRAPH}</aside></article></main><footer><p>{UNRELATED_PARAGRAPH}</footer>""",
    "class names": f"""<div class="cookieNotice"><p>{UNRELATED_PARAGRAPH}</div><div id="content">{BODY}
        <div class="ad-slot">{UNRELATED_PARAGRAPH}</div></div><div id=comments>{f"<p>{UNRELATED_PARAGRAPH}" * 30}</div>""",
    "no hints": f"<div><ul>{LINKS}</ul></div><div>{BODY}</div><div>All rights kept</div>",
    "odd names": f"<div class=q1>{UNRELATED_PARAGRAPH}</div><div class=q2>{BODY}</div><div class=q3>{UNRELATED_PARAGRAPH}",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Since 1998</table>",
    "split": f"""<div><div><div><h1>Marsh</h1><p>{FIRST_PARAGRAPH}</div></div><div class="promo">{UNRELATED_PARAGRAPH}</div>
        <div><div><p>{SECOND_PARAGRAPH}</div></div><div><ul>{LINKS}</ul></div></div>""",
    "headline apart": f"<div><h1>Marsh</h1><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><ul>{LINKS}</ul></div>",
    "headline outside": f"<main><h1>Marsh</h1><article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</article>{UNRELATED_PARAGRAPH}</main>",
    "namesakes": f"<div class=a>Marsh</div><div class=a><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div class=b>1998",
    "sections": f"""<article><h1>Marsh</h1><section><p>{FIRST_PARAGRAPH}</section>
        <section>{SECOND_PARAGRAPH}</section></article>""",
    "own header": f"""<article><header><h1>Marsh</h1><p class=byline>By a walker</header>
        <p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<footer>{UNRELATED_PARAGRAPH}</footer></article>""",
    "line breaks": f"<div><ul>{LINKS}</ul></div><div>Marsh<br>{FIRST_PARAGRAPH}<br/><br>{SECOND_PARAGRAPH}</div>",
    "all in a form": f"<body class='menu-open'><form><div class='x'>{BODY}</div></form></body>",
    "wrapper": f"<div class='page has-sidebar'>{BODY}<div class=sidebar>{UNRELATED_PARAGRAPH * 5}</div></div>",
    "inner clutter": f"""<article>{BODY}<ul>{LINKS}</ul><form><p>{UNRELATED_PARAGRAPH}</form><button>Like</button>
        <p hidden>{UNRELATED_PARAGRAPH}<p style="DISPLAY: none">{UNRELATED_PARAGRAPH}<noscript>{UNRELATED_PARAGRAPH}</noscript></article>""",
    "unmarked talk": f"<article>{BODY}</article><div>{f'<div><p>{UNRELATED_PARAGRAPH}</div>' * 12}</div>",
    "no markup in scripts": f"""<TITLE>Marsh | Site</TITLE><script>s = "</p><p>{UNRELATED_PARAGRAPH}"</SCRIPT>
        <style>p > a {{}}</style><!-- <p>{UNRELATED_PARAGRAPH}</p> --><DIV title='a > b'>{BODY}<!-- unclosed""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>un<b>bro</b>ken\n\t words&nbsp;&amp;lt; &#233;&#xE9; 1 < 2",
            "unbroken words &lt; éé 1 < 2",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><th>d<td>e</table><pre>f\n g</pre>",
            "a b c d e f g",
        ),
        (
            f"<div><p>{FIRST_PARAGRAPH}<p><a href=x>Map</a></div>",
            f"{FIRST_PARAGRAPH} Map",
        ),
        ("<div><b><p>bold</b> plain</p></span>tail</div>", "bold plain tail"),
        ("plain text", "plain text"),
        (f"<nav>{LINKS}</nav><footer>{UNRELATED_PARAGRAPH}</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(7),
)
def test_extracted_text_matches_rendered_text(page, text):
    assert main_text(page) == text


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^<>]*>|.", "".join(LAYOUTS.values())) + ["<"])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>x", "<a href='", "<!--", "<", "<li><ul>", "</p>x"]
)
def test_parses_pathological_pages_in_linear_time(piece):
    start = time.process_time()
    main_text(piece * 60_000)
    assert time.process_time() - start < 10


def test_returns_one_row_per_input_row(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 30_000
    pages = [
        (1, "u", BODY),
        (1, "u", BODY),
        (2, None, None),
        (None, "v", ""),
        (3, "w", long_page),
    ]
    schema = "page_id bigint, url string, html string, text int, n_chars string"
    extracted_df = extract_main_text(
        create_df(spark, schema, [(*page, 0, "clash") for page in pages])
    )
    assert rows_of(extracted_df, "page_id", "url", "n_chars") == [
        (None, "v", 0),
        *[(1, "u", len(TEXT))] * 2,
        (2, None, 0),
        (3, "w", 30_000 * (len(FIRST_PARAGRAPH) + 1) - 1),
    ]
    assert rows_of(extract_main_text(create_df(spark, schema, []))) == []


def test_extracts_article_element_from_sample_pages(spark, samples):
    expected = []
    for page_id, page in read_sample_rows(
        samples / "sf0.1", "pages", "page_id", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", page.split("<article>")[1].split("</article>")[0]
        )
        expected.append((page_id, " ".join(html.unescape(article).split())))
    assert rows_of(page_texts(spark, samples / "sf0.1"), "page_id", "text") == sorted(
        expected
    )
