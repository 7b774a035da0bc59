"""Tests for main text extraction from synthetic HTML pages with common site layouts."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidlake.llm.extraction import extract_main_text, with_main_text
from tests.builders import make_df

FIRST_PARAGRAPH = "The harbour board met on Monday, heard three reports, and put off its vote until spring."
SECOND_PARAGRAPH = "Dredging, the chair said, will cost more than planned, and the ferry has to wait for it."
NOISE = "Other words, with many commas, that are long enough, by far, to pass for an article, too."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f"<li><a href='/{n}'>Another story, number {n} of many</a>" for n in range(12)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>
        <h1>Title</h1><span>By A. Writer</span></header>{BODY}<footer>Tags</footer></article>
        <section id=comments><article><p>{NOISE * 5}</article></section></main>
        <aside><p>{NOISE * 3}</aside><footer>{NOISE}</footer>""",
    "named divs": f"""<div id=header>Site</div><div class="cookieNotice">{NOISE}</div>
        <div class="page has-sidebar"><div class=post><h1>Title</h1><p>{FIRST_PARAGRAPH}
        <div class=ad-slot>{NOISE}</div><form><p>{NOISE}<input></form><p>{SECOND_PARAGRAPH}</div>
        <div class=sidebar>{NOISE}</div></div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div><h1>Title</h1><div><div>{BODY}</div></div>
        <div>Printed today</div></div><div>All rights reserved</div>""",
    "unnamed comments": f"""<div><div class=x1><h1>Title</h1>{BODY}</div>
        <div class=x2>{f"<div><b>Reader</b><p>{NOISE}</div>" * 4}</div></div>""",
    "split article": f"""<div><h1>Title</h1><section><div><p>{FIRST_PARAGRAPH}</div></section>
        <div><ul>{LINKS}</ul></div><section><div><p>{SECOND_PARAGRAPH}</div></section></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h2>Title</h2>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</table>",
    "form around all": f"<form><div><h1>Title</h1>{BODY}<button>Send</button></div></form>",
    "links inside": f"<article><h1>Title</h1>{BODY}<ul>{LINKS}</ul><p hidden>{NOISE}</article>",
    "scripts": f"""<title>{NOISE}</title><STYLE>p {{}}</STYLE><script>x = "</p><p>{NOISE}"</script>
        <!-- <p>{NOISE} --><h1 title="a > b">Title</h2><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}<div class="cut""",
    "topic classes": f"""<nav>{LINKS}</nav><article class="post category-social tag-ads">
        <h2>Title</h2>{BODY}</article><div>Printed today</div>""",
    "layout classes": f"""<div class="wrap with-sidebar no-ads comments-open"><div><h2>Title</h2>
        {BODY}</div><div class=sidebar>{NOISE}</div></div>""",
    "header of a post": f"""<div id=page><header><h1>Site</h1></header><div class=post>
        <header><h2>Title</h2><p>By A. Writer</header>{BODY}</div></div>""",
    "named header of a post": f"""<div class=site-header><h1>Site</h1></div><div>
        <div class=entry-header><h1>Title</h1>By A. Writer</div><div>{BODY}</div></div>""",
    "wrapped headline": f"<div><div><h1>Title</h1></div><div>{BODY}</div><div>Print</div></div>",
    "anchored heading": f"<div><h2 id=related-work class=section-header>Title</h2>{BODY}</div>",
    "joined names": f"""<article><div id=cookiebar>{NOISE}</div><h1>Title</h1>{BODY}
        <ol class=commentlist><li>{NOISE}</ol><div class=postfooter>{NOISE}</div></article>""",
    "commentary": f"<div class=commentary><h2>Title</h2>{BODY}</div><div class=ad>{NOISE}</div>",
    "counted comments": f"""<article><h1>Title</h1>{BODY}<section><h3>2 Comments</h3>
        <p>{NOISE * 4}<p>{NOISE}</section></article>""",
    "form around a lesser heading": f"""<form><nav>{LINKS}</nav><div><h2>Title</h2>{BODY}</div>
        <div class=comments>{NOISE}</div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_text(LAYOUTS[layout])
        == f"Title\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_blocks_are_decoded_and_joined_in_document_order():
    html = """<article> Lead&nbsp;in <p> a\n <i>b</i>c &amp;lt; &#233;&#x4e2d; 1 < 2 </p>after
        <ul><li>x<li><a href=/>y</a> and more</ul><table><tr><td>1<td>2</table><p> <p>No.<br>Yes."""
    assert (
        extract_main_text(html)
        == "Lead\xa0in\na bc &lt; é中 1 < 2\nafter\nx\ny and more\n1\n2\nNo. Yes."
    )


def test_table_header_row_is_not_treated_as_page_header():
    html = (
        f"<article>{BODY}<table><tr class=header><th>Year<tr><td>2020</table></article>"
    )
    assert (
        extract_main_text(html) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nYear\n2020"
    )


def test_code_comment_is_not_treated_as_user_comment():
    assert (
        extract_main_text("<pre>x = 1 <span class=comment># one</span></pre>")
        == "x = 1 # one"
    )


@pytest.mark.parametrize(
    "junk", ["<div>", "<b>", "<li><ul>", "</p>", "<p><span>", "<![x]>"]
)
def test_deeply_nested_or_unmatched_tags_parse_in_linear_time(junk):
    assert extract_main_text(junk * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &#;!-x", "<p", "<a href", "<main", "<br>", "9" * 5000]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_main_text("".join(fragments))


def test_pages_without_article_return_empty_text(spark):
    pages = [None, "", f"<nav>{LINKS}</nav><footer>{NOISE}", f"<ul>{LINKS}"]
    pages += [BODY, BODY, BODY * 9000]
    df = make_df(spark, ((page, "old") for page in pages), "html string, text string")
    expected = (
        [""] * 4
        + [f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"] * 2
        + ["\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 9000)]
    )
    assert [row.text for row in with_main_text(df).collect()] == expected
