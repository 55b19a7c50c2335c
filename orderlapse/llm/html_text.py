"""Extract the visible text of web pages, preserving its layout."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from orderlapse.llm.frames import to_utf8_bytes
from orderlapse.llm.html_layout import render_text
from orderlapse.llm.html_tree import parse_html


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with the text a browser would display for ``html_col``.

    Block elements start new lines; paragraphs, headings, lists and tables are surrounded by blank
    lines. List items keep their markers and nesting, table cells are aligned in columns, and
    preformatted text keeps its whitespace. Boilerplate is not removed. Only non-visible content is
    omitted: the head, scripts, comments, closed details and dialogs, and anything hidden by an
    attribute, an inline style, or a tag, class or id rule in the page's embedded screen style
    sheets. Style conflicts are resolved by ``!important``, then specificity, then source order.

    Malformed markup is repaired without raising, and pages may be of any length or depth. A null
    or empty page yields an empty string. An existing ``text`` column is overwritten. All other
    columns and all rows, including duplicates, are preserved; an empty input returns no rows.
    Does not trigger a shuffle.
    """

    @arrow_udf("string")
    def extract_visible_text(html_bytes: pa.Array) -> pa.Array:
        decoded = (
            value.as_py().decode("utf-8-sig", errors="replace") for value in html_bytes
        )
        return pa.array(
            (render_text(parse_html(page)).encode() for page in decoded), pa.string()
        )

    return pages.withColumn("text", extract_visible_text(to_utf8_bytes(html_col)))
