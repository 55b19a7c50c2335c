"""Tests for visible text extraction and layout on small synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderlapse.llm import queries
from orderlapse.llm.html_layout import render_text
from orderlapse.llm.html_text import extract_text
from orderlapse.llm.html_tree import parse_html
from tests.compare import values
from tests.llm.corpus import get_executed_plan, read_table_rows

LAYOUT_CASES = {
    "inline": ("a <b> b</b>c\n\t<i>d </i> e&nbsp;&nbsp;f", "a bc d e  f"),
    "blocks": ("<h1>T</h1><div>a</div><div>b</div><p>c</p>d", "T\n\na\nb\n\nc\n\nd"),
    "breaks": ("<br>a<br>b<br><br>c<br><p>d", "a\nb\n\nc\n\nd"),
    "implied paragraphs": ("<p><b>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "references": ("1 < 2 &amp;&lt;p&gt; &#233; &bogus;", "1 < 2 &<p> é &bogus;"),
    "quoted brackets": ("<a title='a>b' href=\"c>\">x</a>", "x"),
    "preformatted": ("<pre>\n a  b\n\n  <b>c</b></pre>d", " a  b\n\n  c\n\nd"),
    "lists": (
        "x<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>",
        "x\n\n- a\n  9. b\n  10. c\n      d\n- e",
    ),
    "list values": ("<ol reversed><li>a<li></li><li value=7>b</ol>", "3. a\n7. b"),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "quotes": ("a<blockquote><p>b<p>c</blockquote>d", "a\n\n  b\n\n  c\n\nd"),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>a<td>100<tr><td>日本<td align=right>7",
        "T\nname  n\na     100\n日本    7",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "nested tables": (
        "<table><td>a<br>bb<td><table><td>1<td>2<tr><td>3</table><td>z</table>",
        "a   1  2  z\nbb  3",
    ),
    "stray table parts": ("<td>a</td></tr><table>b<tr><td>c</table>", "a\n\nb\nc"),
}
HIDDEN_CONTENT_CASES = [
    "<head><title>x</title><meta charset=a>a",
    "<!doctype html><!-- <p>x -->a<!-- x",
    "<script>if (x < 1) write('</p>x')</SCRIPT >a<style>x{}",
    "<template><table><td>x</template>a<noscript><p>x</noscript>",
    "<p hidden>x<p>a",
    "<ul hidden><li>x</ul><span style='color:red; DISPLAY : none'>x<span>x</span>x</span>a",
    "<div style='visibility:hidden'>x<b style='visibility: visible'>a</b></div>",
    "<details><summary>a</summary>x</details><dialog>x</dialog>",
    "<b class='k ad'>x</b><i id=n>x</i><u>a</u><style>.ad,#n{display:none}"
    "@media print{u{display:none}}</style>",
    "<svg><title/><desc>x</desc></svg><video><p>x</video>a",
]
CSS_CASCADE_CASES = {
    "later rule": "<style>.on{display:block}.off{display:none}</style><p class='off on'>x<p>a",
    "later rule shows": "<style>.off{display:none}.on{display:block}</style><p class='on off'>a",
    "specific rule": "<style>p#n{display:block}#n,.off{display:none}</style><p id=n class=off>a",
    "important rule": "<style>i{display:none !important}</style><i style='display:inline'>x</i>a",
    "important own": "<b style='display:none!important;display:inline'>x</b>a",
    "capital tag": "<style>I.Off{display:none}</style><i class=Off>x</i><i class=off>a</i>",
    "print sheet": "<style media=print>p{display:none}</style><p>a",
    "screen sheet": "<style media='print, Screen'>i{display:none}</style><i>x</i>a",
    "inert sheet": "<template><style>p{display:none}</style></template><p>a",
}
TAG_NAMES = "p div b a ul ol li dl dd table tr td th tbody caption pre h1 br select option body".split()
TOKENS = st.sampled_from(
    [*(f"<{t}>" for t in TAG_NAMES), *(f"</{t}>" for t in TAG_NAMES), *[None] * 15]
)


@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_layout(name):
    page, expected = LAYOUT_CASES[name]
    assert render_text(parse_html(page)) == expected


@pytest.mark.parametrize("page", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_content(page):
    assert render_text(parse_html(page)) == "a"


@pytest.mark.parametrize("name", CSS_CASCADE_CASES)
def test_conflicting_styles_follow_css_cascade(name):
    assert render_text(parse_html(CSS_CASCADE_CASES[name])) == "a"


@settings(max_examples=500, deadline=None)
@given(st.lists(TOKENS, max_size=50))
def test_malformed_html_does_not_drop_or_duplicate_words(tokens):
    page = "".join(token or f" w{n} " for n, token in enumerate(tokens))
    assert sorted(re.findall(r"w\d+", render_text(parse_html(page)))) == sorted(
        re.findall(r"w\d+", page)
    )


@settings(max_examples=300, deadline=None)
@given(st.text("<>/!-=\"'&#;ap1 \n\0é", max_size=40))
def test_renders_arbitrary_input_without_error(page):
    render_text(parse_html(page)).encode()


def test_pathological_pages_render_with_bounded_output():
    assert render_text(parse_html("<div><b>" * 20_000 + "deep")) == "deep"
    assert (
        render_text(parse_html("a &#" + "9" * 9000 + "; <a b='" * 9000))
        == "a \N{REPLACEMENT CHARACTER}"
    )
    assert (
        render_text(parse_html("<table><td>a<td>b" * 9000)).split() == ["a", "b"] * 9000
    )
    assert len(render_text(parse_html("<ul><li>x" * 3000))) < 3000 * 50
    assert (
        len(render_text(parse_html("<table><td>" + "x" * 9999 + "<tr><td><td>y" * 999)))
        < 100_000
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "\N{BOM}<p>é"),
        (3, "<p>x" * 30_000),
        (4, "a"),
        (4, "a"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", lit(0)
    )
    result = extract_text(pages)
    assert values(result, "page_id", "text") == [
        (None, "é"),
        (1, ""),
        (2, ""),
        (3, "\n\n".join("x" * 30_000)),
        (4, "a"),
        (4, "a"),
    ]
    assert "Exchange" not in get_executed_plan(result)
    assert extract_text(pages.limit(0)).count() == 0


def test_page_texts_query_preserves_all_body_text(spark, sample_folder):
    text_by_page_id = dict(
        values(queries.page_texts(spark, sample_folder), "page_id", "text")
    )
    for page in read_table_rows(sample_folder, "pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", "-")
        expected = html.unescape(re.sub("<[^>]*>", "", body))
        assert "".join(text_by_page_id[page["page_id"]].split()) == "".join(
            expected.split()
        )
