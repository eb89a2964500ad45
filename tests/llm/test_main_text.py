"""Tests for article extraction and boilerplate removal across layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from daybook.llm.main_text import extract_main_text, extract_page_text
from daybook.llm.tables import PAGES
from tests.llm.corpus import add_conflicting_columns

FIRST_PARAGRAPH = "The river rose in the night, and by the morning it had reached the steps of the old mill."
SECOND_PARAGRAPH = "It was the third flood of the year, and the council has promised to pay for a wall."
USER_COMMENT = "I was there with my dog and it was the worst thing that we have seen in all these years."
KEYWORDS = "flood river mill council wall weather rain storm water damage insurance news local town"
LINKS = '<a href="/">Home</a> | <a href="/news">News</a> | <a href="/sport">Sport</a>'
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody was hurt.</p><p>{SECOND_PARAGRAPH}</p><p>More soon.</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nNobody was hurt.\n{SECOND_PARAGRAPH}\nMore soon."
PARAGRAPHS = BODY.removeprefix("<h1>Flood</h1>")
COMMENT_THREAD = f"<p>{USER_COMMENT}</p>" * 4

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1></header><nav>{LINKS}</nav><main><article>{BODY}
        <aside>{USER_COMMENT}</aside><article><p>{USER_COMMENT}</p></article></article>
        <form><p>{USER_COMMENT}</p></form></main><footer>{USER_COMMENT}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="cookieNotice">{USER_COMMENT}</div>
        <div>{BODY}<div class="ad-slot">Buy boots</div></div></div>
        <ol class="comments"><li>{USER_COMMENT}<li>{USER_COMMENT}</ol>""",
    "unmarked": f"""<div><div>{LINKS}</div><div>{USER_COMMENT}</div><div>{BODY}</div>
        <div><div><b>Sam</b><p>{USER_COMMENT}</p></div></div><div>© Daily</div></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{KEYWORDS}<tr><td>© Daily</table>",
    "flat": f"<div>{LINKS}</div>{BODY}<div>{KEYWORDS}</div><p>Tags</p><p>{LINKS}</p>© Daily",
    "all in a form": f"<form><div>{LINKS}</div><div>{BODY}</div><button>Send</button></form>",
    "article header": f"""<article><header><h1>Flood</h1><p>By Sam</p></header>
        {PARAGRAPHS}</article>""",
    "hidden": f'<article>{BODY}<p hidden>{USER_COMMENT}<p style="display: none">{USER_COMMENT}</article>',
    "post header": f"""<div><div class="post-header"><h1>Flood</h1><div>By Sam</div></div>
        <div>{PARAGRAPHS}</div></div><div>{LINKS}</div>""",
    "header in main": f"""<header><h1>Daily</h1></header>
        <main><header><div><h1>Flood</h1></div><nav><h2>Menu</h2></nav></header>{PARAGRAPHS}""",
    "linked headline": f'<article><h1><a href="/flood">Flood</a></h1>{PARAGRAPHS}</article>',
    "linked site name": f'<h1><a href="/">Daily</a></h1><div>{BODY}</div><div>{USER_COMMENT}</div>',
    "state classes": f'<h1>Flood</h1><div class="text has-ads no-sidebar">{PARAGRAPHS}</div>',
    "topic classes": f"""<article class="tag-social category-cookies comments-open">{BODY}</article>
        <div id="comments">{COMMENT_THREAD}</div>""",
    "inline": f"""<article>{BODY}<p><span hidden><span>a</span>b</span>
        <i style="visibility:hidden">c</p>
        <ins class="adsbygoogle">Buy boots</ins><a class="sponsored">Buy</a></article>""",
    "open advert": f'<article><h1>Flood</h1><p><span class="ad">Buy boots{PARAGRAPHS}</article>',
    "open button": f"<div><button>Menu</div><article>{BODY}</article>",
    "custom element": f"<cookie-banner><p>{USER_COMMENT}</p></cookie-banner>{BODY}",
    "labelled": f'<article>{BODY}<div aria-label="Advertisement">{USER_COMMENT}</div></article>',
    "teasers": f"""<h1>Daily</h1><article><h2>Flood</h2>{PARAGRAPHS}</article>
        <article><h3><a href="/dog">A dog</a></h3><p>{USER_COMMENT}</p></article>""",
    "headed comments": f"<div>{BODY}<h3>3 Comments</h3><h4>Sam</h4><div>{USER_COMMENT}</div></div>",
    "comments in article": f"<article>{BODY}<section><h2>Kommentare (4)</h2>{COMMENT_THREAD}</article>",
    "long comments": f"<div><div>{BODY}</div><div><h3>Reader comments</h3>{COMMENT_THREAD}</div></div>",
    "lower headline": f"<div><h2>Flood</h2>{PARAGRAPHS}</div><div><p>{USER_COMMENT}</p></div>",
    "main alone": f"<div>{USER_COMMENT}</div><main><p>Flood</p>{PARAGRAPHS}</main><div>{USER_COMMENT}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<html><head><title>Daily</title><style>p{}</style><script>x="</p>"</script></head>'
    assert (
        extract_page_text(f"{head}<body><!-- <p>{USER_COMMENT} -->{LAYOUTS[layout]}")
        == ARTICLE
    )


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    blocks = [
        "Top",
        LINKS,
        "Menu",
        KEYWORDS,
        FIRST_PARAGRAPH,
        "Kept",
        "Also kept",
        SECOND_PARAGRAPH,
        LINKS,
        "End",
    ]
    page = "".join(f"<section><div>{block}</div></section>" for block in blocks)
    assert (
        extract_page_text(page)
        == f"{FIRST_PARAGRAPH}\nKept\nAlso kept\n{SECOND_PARAGRAPH}"
    )


def test_handles_html_entities_whitespace_and_line_breaks():
    page = "<article><p> a&amp;b &#233;\n\t<b>bo</b>ld<br>on<br> <br>next &lt;p&gt;<p>same<p>same"
    assert extract_page_text(page) == "a&b é bold on\nnext <p>\nsame\nsame"
    assert extract_page_text(f"<p>a<![odd]>&#{'9' * 5000};") == "a\ufffd"


@given(
    st.lists(
        st.sampled_from(
            [*re.findall("<[^>]*>", str(LAYOUTS)), FIRST_PARAGRAPH, "<", "<![", "&#"]
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    assert all(
        block == block.strip()
        for block in extract_page_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows_long_page_conflicting_columns_and_empty_input(spark):
    nested_html = f"<div><p>{FIRST_PARAGRAPH}" * 10_000
    rows = [(1, None, None), (2, "u", ""), (3, "u", LINKS), (4, "u", nested_html)]
    rows += [(None, None, BODY)] * 2
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, PAGES.schema), "text"
    )
    result = extract_main_text(pages_df).collect()
    assert [row.text for row in result] == [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 10_000),
        *[ARTICLE] * 2,
    ]
    assert (
        result[0].digest == "mine"
        and not extract_main_text(pages_df.limit(0)).collect()
    )
