"""Tests for main text extraction. The pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditcast.llm import jobs
from auditcast.llm.main_text import extract_page_text, extract_main_text
from tests.llm.support import evaluate_column
from tests.support import load, to_pandas

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields were under water. Nobody was hurt."
SECOND_PARAGRAPH = "Engineers say the old dam held, although its spillway, built a century ago, needs repair."
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Dam</h2><p>{SECOND_PARAGRAPH}</p><ul><li>One<li>Two</ul><p>End."
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nDam\n{SECOND_PARAGRAPH}\nOne\nTwo\nEnd."
MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "World news", "Sport", "About us")
)
COMMENT_HTML = "<p>Great piece, thanks! I remember the last flood, too, and it was, honestly, far worse than this.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><main><article>{BODY}</article>"
    f"<aside>{COMMENT_HTML}</aside><section id=comments><article>{COMMENT_HTML * 9}</article></section></main><footer>© Us",
    "named boxes": f'<div class="cookie-notice">{COMMENT_HTML}</div><div class="page has-sidebar"><div class=post>{BODY}'
    f"<div class=adSlot>Buy now, pay later.</div></div><div id=sidebar>{COMMENT_HTML * 3}</div></div>",
    "unnamed boxes": f"<div class=a><ul>{MENU}</ul></div><div class=b>Buy now, pay later.</div>"
    f"<div class=c>{BODY}</div><div class=d><div>{COMMENT_HTML * 4}</div></div><div class=e><p>All rights reserved.</div>",
    "table": f"<table><tr><td class=l><ul>{MENU}</ul><td class=r>{BODY}</table>",
    "in a form": f"<form><nav>Menu</nav><div>{BODY}</div><label>Name <input></label><button>Send</button></form>",
    "article header": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}<footer>Tags</footer></article>",
    "links in the article": f"<article>{BODY}<ul class=more>{MENU}</ul><form>{COMMENT_HTML}</form></article>",
}
HTML_FRAGMENTS = [
    *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
    *'<>&"= x',
    "<!--",
    "<![",
    "<svg/>",
    "<script>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = (
        "<head><title>Flood</title><style>p{}</style><script>x='</p>'</script></head>"
    )
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body><!-- <p>old</p> -->{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def test_uses_density_ratios_without_semantic_markup():
    page = f"<div><ul>{MENU}</ul></div><div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>So.</div></div><div>Est. 1901</div>"
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nSo."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600;  \n c</p>", "a &lt; b é😀 c"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>.<br>next<p><b>open<p>again",
            "unbroken link.\nnext\nopen\nagain",
        ),
        (
            "<p>seen <span hidden>not</span><i style='display: none'>this</i>1 < 2</div></p>",
            "seen 1 < 2",
        ),
        ("<p>kept<noscript><p>enable scripts</p></noscript></p>", "kept"),
        ("\ufeffbare text", "bare text"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(7),
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_handles_null_empty_deeply_nested_and_long_pages(spark):
    pages = [
        None,
        "",
        "<div>" * 20_000 + "deep",
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}",
        "<a b='" * 100_000,
    ]
    assert evaluate_column(spark, pages, extract_main_text("text")) == [
        "",
        "",
        "deep",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        "",
    ]


def test_page_texts_job_extracts_complete_articles(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>|<br>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    actual = to_pandas(jobs.page_texts(spark, medium_dir), "page_id")
    assert actual.text.tolist() == list(
        map(extract_article, load(medium_dir, "pages").sort_values("page_id").html)
    )
    assert actual.n_chars.tolist() == list(map(len, actual.text))
