"""A lenient HTML tree builder that infers omitted tags, as browsers do.

The tag sets come from the parsing and rendering sections of the HTML standard.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("ul ol menu dir")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("tr caption colgroup")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
        "table xmp"
    )
)
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "script style title textarea xmp iframe noembed noframes noscript"
)
METADATA_TAGS = tag_set("base link meta noscript script style template title")
# Inline elements whose end tag also closes any unclosed blocks inside them.
CONTAINER_TAGS = tag_set("audio button canvas math object select svg video")

# Scope boundaries: the search for an open element stops at these tags.
DEFAULT_SCOPE = tag_set("table td th caption template object button")
TABLE_SCOPE = tag_set("table template")
ANY_BLOCK = "any block"
INLINE_SCOPE = DEFAULT_SCOPE | {ANY_BLOCK}
# Maps a start tag to (open elements it implicitly closes, scope boundaries for the search).
IMPLIED_END_TAGS = {
    "li": (tag_set("li"), DEFAULT_SCOPE | LIST_TAGS),
    "a": (tag_set("a"), INLINE_SCOPE),
    "option": (tag_set("option"), tag_set("select")),
    "optgroup": (tag_set("option optgroup"), tag_set("select")),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), DEFAULT_SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(TABLE_PART_TAGS, (TABLE_PART_TAGS, TABLE_SCOPE)),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, TABLE_SCOPE),
    **dict.fromkeys(
        CELL_TAGS, (TABLE_PART_TAGS - ROW_GROUP_TAGS - {"tr"}, TABLE_SCOPE)
    ),
}

# Each branch matches unterminated markup to the end of the input, so nothing is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*"? | =\s*'[^']*'? | = )*) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list[Element | str]


class Page(NamedTuple):
    root: Element
    style_sheets: list[str]


def parse_html(html: str) -> Page:
    """Parse any string into an HTML tree, tolerating malformed markup."""
    builder, style_sheets, pos = _TreeBuilder(), [], 0
    while match := MARKUP_PATTERN.search(html, pos):
        builder.text(_decode_entities(html[pos : match.start()]))
        closing_slash, name, raw_attributes = match.groups()
        pos = match.end()
        if name is None:
            continue
        tag = name.lower()
        if closing_slash:
            builder.end(tag)
            continue
        builder.start(
            tag, _parse_attributes(raw_attributes), raw_attributes.endswith("/")
        )
        if tag in RAW_TEXT_TAGS and builder.stack[-1].tag == tag:
            content = html[pos : RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()]
            builder.text(
                _decode_entities(content) if tag in ("title", "textarea") else content
            )
            pos += len(content)
            if (
                tag == "style"
                and not builder.depths["template"]
                and _applies_to_screen(builder.stack[-1])
            ):
                style_sheets.append(content)
    builder.text(_decode_entities(html[pos:]))
    return Page(builder.stack[0], style_sheets)


class _TreeBuilder:
    """Tracks open elements. ``depths`` maps each tag, and ``ANY_BLOCK``, to its stack indices."""

    def __init__(self) -> None:
        self.stack = [Element("document", {}, [])]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def text(self, content: str) -> None:
        if self.stack[-1].tag == "head" and content.strip():
            self.end("head")
        if content:
            self.stack[-1].children.append(content)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if self.stack[-1].tag == "head" and tag not in METADATA_TAGS:
            self.end("head")
        if tag in TABLE_PART_TAGS and not self.depths["table"]:
            return
        if tag in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close(["p"], DEFAULT_SCOPE)
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self.end(tag)
        if tag in CELL_TAGS and self._innermost(["tr"]) < self._innermost(["table"]):
            self.start("tr", {})

        element = Element(tag, attributes, [])
        self.stack[-1].children.append(element)
        is_self_closing_foreign = self_closing and (
            tag in ("svg", "math") or self._innermost(["svg", "math"])
        )
        if tag not in VOID_TAGS and not is_self_closing_foreign:
            for key in _get_depth_keys(tag):
                self.depths[key].append(len(self.stack))
            self.stack.append(element)

    def end(self, tag: str) -> None:
        if tag in ("html", "body"):
            return
        if tag == "table" or tag in TABLE_PART_TAGS:
            scope = TABLE_SCOPE
        elif tag == "template":
            scope = frozenset()
        else:
            scope = (
                DEFAULT_SCOPE
                if tag in BLOCK_TAGS or tag in CONTAINER_TAGS
                else INLINE_SCOPE
            )
        closed = self._close(HEADING_TAGS if tag in HEADING_TAGS else [tag], scope)
        if not closed and tag in ("p", "br"):
            self.stack[-1].children.append(Element(tag, {}, []))

    def _close(self, tags: Iterable[str], scope: Iterable[str]) -> bool:
        """Close the innermost of ``tags`` and its descendants, unless a ``scope`` tag is deeper."""
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self.stack) - 1 and depth < self._innermost(scope)
        ):
            return False
        while len(self.stack) > depth:
            for key in _get_depth_keys(self.stack.pop().tag):
                self.depths[key].pop()
        return True

    def _innermost(self, keys: Iterable[str]) -> int:
        return max(
            [depths[-1] for key in keys if (depths := self.depths.get(key))], default=0
        )


def _get_depth_keys(tag: str) -> tuple[str, ...]:
    return (tag, ANY_BLOCK) if tag in BLOCK_TAGS else (tag,)


def _applies_to_screen(style_element: Element) -> bool:
    media_queries = style_element.attributes.get("media", "").lower().split(",")
    return any(
        query.strip() in ("", "all", "screen", "only screen") for query in media_queries
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = reversed(ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
