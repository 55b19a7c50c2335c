"""Render the visible content of an HTML tree as plain text."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

from orderlapse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    Page,
    tag_set,
)

HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script "
    "style template title video"
)
PREFORMATTED_TAGS = tag_set("pre listing textarea xmp")
# Blocks surrounded by blank lines; other blocks only start a new line.
BLANK_LINE_TAGS = HEADING_TAGS | tag_set(
    "blockquote dl figure hr listing p pre table xmp"
)
LINE_BREAK_TAGS = BLOCK_TAGS | PREFORMATTED_TAGS | tag_set("caption option tr")
INDENTED_TAGS = tag_set("blockquote dd")

COLUMN_GAP = 2
# Limit padding so that a malicious page cannot inflate the output. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_PADDING = 240
MAX_SPAN = 64
MAX_INDENT = 40
MAX_TABLE_DEPTH = 16

CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
CSS_DECLARATION_PATTERN = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
SIMPLE_SELECTOR_PATTERN = re.compile(r"([\w-]*)(?:([.#])([\w-]+))?")
# A tag selector adds 1 to these values. Inline styles outrank every selector.
SPECIFICITY = {"": 0, ".": 10, "#": 100}
INLINE_STYLE_SPECIFICITY = 1000
COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


class _Declaration(NamedTuple):
    """A CSS property value. Declarations sort in ascending order of cascade precedence."""

    important: bool
    specificity: int
    place: int
    value: str


Styles = dict[str, dict[str, _Declaration]]


def render_text(page: Page) -> str:
    """Return a page's visible text, using an explicit stack to support any nesting depth."""
    rules = _parse_simple_rules(page.style_sheets)
    root_context = _LayoutContext(_TextFlow())
    stack = [_layout_element(page.root, root_context, rules)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        else:
            stack.append(_layout_element(*child, rules))
    return "\n".join(root_context.flow.finish())


class _TextFlow:
    """An output line buffer. ``lead`` prefixes the next line and ``indent`` subsequent lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.run: list[str] = []
        self.blank_due = False
        self.lead = self.indent = ""

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.replace("\r\n", "\n").split("\n")
            for line in complete_lines:
                self.run.append(line)
                self.break_line()
        else:
            text = COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
            if not self.run or self.run[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self.run.append(text)

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        line, self.run = "".join(self.run).replace("\xa0", " ").rstrip(), []
        if self.lines and (not line or (self.blank_due and self.lines[-1])):
            self.lines.append("")
        if line:
            self.lines.append(self.lead + line)
            self.lead, self.blank_due = self.indent, False

    def end_block(self, add_blank_line: bool = False) -> None:
        if self.run:
            self.break_line()
        self.blank_due |= add_blank_line

    def finish(self) -> list[str]:
        self.end_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class _TableCell(NamedTuple):
    flow: _TextFlow
    columns: int
    rows: int
    to_the_right: bool


class _LayoutContext(NamedTuple):
    """Inherited layout state, including the output buffer and the enclosing list and table."""

    flow: _TextFlow
    numbering: _ListNumbering | None = None
    table: list[list[_TableCell]] | None = None
    table_depth: int = 0
    visible: bool = True
    preformatted: bool = False


class _ListNumbering:
    """Generates the bullet or number markers for a list's items."""

    def __init__(self, element: Element) -> None:
        self.ordered = element.tag == "ol"
        self.step = -1 if "reversed" in element.attributes else 1
        num_items = sum(
            not isinstance(child, str) and child.tag == "li"
            for child in element.children
        )
        self.next = _get_int_attribute(
            element, "start", num_items if self.step < 0 else 1
        )

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.next)
        self.next = number + self.step
        return f"{number}. " if self.ordered else "- "


def _layout_element(
    element: Element, parent_context: _LayoutContext, rules: Styles
) -> Iterator[tuple[Element, _LayoutContext]]:
    """Lay out one element, yielding its child elements to the caller in document order."""
    tag = element.tag
    style = _compute_style(element, rules)
    if _is_hidden(element, style):
        return
    context = _derive_child_context(element, style, parent_context)
    flow = parent_context.flow
    if tag == "br":
        flow.break_line()
    display = style.get("display", "block" if tag in LINE_BREAK_TAGS else "inline")
    is_block = tag == "table" or not display.startswith(
        ("inline", "contents", "table-cell")
    )
    add_blank_line = tag in BLANK_LINE_TAGS or (
        tag in LIST_TAGS and parent_context.numbering is None
    )
    if is_block:
        flow.end_block(add_blank_line)

    marker = "  " if tag in INDENTED_TAGS else ""
    if tag == "li":
        marker = (
            parent_context.numbering.marker(element)
            if parent_context.numbering
            else "- "
        )
    prefix = flow.lead
    indent = flow.indent
    initial_line_count = len(flow.lines)
    if is_block and marker:
        flow.lead = prefix[:MAX_INDENT] + marker
        flow.indent = indent[:MAX_INDENT] + " " * len(marker)

    for child in _get_visible_children(element):
        if not isinstance(child, str):
            yield child, context
        elif context.visible:
            context.flow.write(child, context.preformatted)

    if tag in CELL_TAGS and context.table is None:
        flow.write(" ", preformatted=False)
    if tag == "table" and context.table:
        flow.end_block()
        flow.write("\n".join(_render_table(context.table)), preformatted=True)
    if is_block:
        flow.end_block(add_blank_line)
        flow.lead, flow.indent = (
            prefix if len(flow.lines) == initial_line_count else indent
        ), indent


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    default_display = (
        "none" if is_closed_dialog or "hidden" in element.attributes else None
    )
    return element.tag in HIDDEN_TAGS or style.get("display", default_display) == "none"


def _derive_child_context(
    element: Element, style: dict[str, str], context: _LayoutContext
) -> _LayoutContext:
    """Return the context for an element's children, and append rows and cells to their table."""
    tag = element.tag
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            preformatted=style.get("white-space", "pre").startswith("pre")
        )
    if tag in LIST_TAGS:
        return context._replace(numbering=_ListNumbering(element))
    if tag == "table":
        align_columns = context.table_depth < MAX_TABLE_DEPTH
        return context._replace(
            table=[] if align_columns else None, table_depth=context.table_depth + 1
        )
    if context.table is None:
        return context
    if tag == "tr":
        context.table.append([])
    if tag in CELL_TAGS:
        spans = (
            min(max(_get_int_attribute(element, name, 1), 1), MAX_SPAN)
            for name in ("colspan", "rowspan")
        )
        cell = _TableCell(
            _TextFlow(), *spans, element.attributes.get("align", "").lower() == "right"
        )
        context.table[-1].append(cell)
        return context._replace(flow=cell.flow, numbering=None)
    return context


def _get_visible_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.tag == "details" and "open" not in element.attributes:
        return [c for c in children if not isinstance(c, str) and c.tag == "summary"][
            :1
        ]
    if element.tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\r").removeprefix("\n"), *children[1:]]
    return children


def _render_table(rows: list[list[_TableCell]]) -> Iterator[str]:
    """Render table rows as lines of text with left- or right-aligned columns."""
    positioned_rows: list[list[tuple[int, _TableCell, list[str]]]] = []
    next_free_row: dict[int, int] = defaultdict(int)
    width_constraints: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for row_index, row in enumerate(rows):
        positioned_rows.append([])
        stop = 0
        for cell in row:
            start = next(
                column for column in count(stop) if next_free_row[column] <= row_index
            )
            stop, lines = start + cell.columns, cell.flow.finish()
            next_free_row.update(
                dict.fromkeys(range(start, stop), row_index + cell.rows)
            )
            positioned_rows[-1].append((start, cell, lines))
            if lines:
                width_constraints[stop].append(
                    (start, min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH))
                )

    column_offsets = [0]
    for stop in range(1, len(next_free_row) + 1):
        required_offsets = (
            column_offsets[start] + width + COLUMN_GAP
            for start, width in width_constraints[stop]
        )
        column_offsets.append(max([column_offsets[-1], *required_offsets]))

    for row in positioned_rows:
        line_parts: dict[int, list[str]] = defaultdict(list)
        line_widths: dict[int, int] = defaultdict(int)
        for start, cell, lines in row:
            for i, line in enumerate(lines):
                width, right_edge = (
                    _display_width(line),
                    column_offsets[start + cell.columns] - COLUMN_GAP,
                )
                target_offset = max(
                    column_offsets[start],
                    right_edge - width if cell.to_the_right else 0,
                )
                padding = min(
                    max(
                        target_offset - line_widths[i],
                        COLUMN_GAP if line_widths[i] else 0,
                    ),
                    MAX_PADDING,
                )
                line_parts[i].append(" " * padding + line)
                line_widths[i] += padding + width
        yield from map("".join, line_parts.values())


def _display_width(text: str) -> int:
    """Return the number of columns ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = [char for char in text if not unicodedata.combining(char)]
    return len(base_chars) + sum(
        unicodedata.east_asian_width(char) in "WF" for char in base_chars
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _parse_simple_rules(style_sheets: list[str]) -> Styles:
    """Return the highest-precedence declarations for each tag, class or id selector."""
    rules: Styles = {}
    for source_order, (selectors, body) in enumerate(
        _iter_top_level_rules(style_sheets)
    ):
        declarations = _parse_declarations(body)
        for selector in selectors.split(",") if declarations else ():
            if match := SIMPLE_SELECTOR_PATTERN.fullmatch(selector.strip()):
                tag, prefix, name = match.groups("")
                ranked = _rank_declarations(
                    declarations, SPECIFICITY[prefix] + bool(tag), source_order
                )
                _apply_cascade(
                    rules.setdefault(tag.lower() + prefix + name, {}), ranked
                )
    return rules


def _iter_top_level_rules(style_sheets: list[str]) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each rule not nested in an at-rule such as ``@media``."""
    for sheet in style_sheets:
        depth, selectors = 0, ""
        for text, brace in re.findall(
            r"([^{}]*)([{}]|\Z)", CSS_COMMENT_PATTERN.sub("", sheet)
        ):
            if brace == "{" and not depth:
                selectors = text.rpartition(";")[2]
            elif brace == "}" and depth == 1:
                yield selectors, text
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _parse_declarations(body: str) -> dict[tuple[str, bool], str]:
    """Return the last declared value for each (property, ``!important`` flag) pair."""
    return {
        (name, bool(important)): value
        for name, value, important in CSS_DECLARATION_PATTERN.findall(body.lower())
    }


def _rank_declarations(
    declarations: dict[tuple[str, bool], str], specificity: int, source_order: int
) -> Iterator[tuple[str, _Declaration]]:
    for (name, important), value in declarations.items():
        yield name, _Declaration(important, specificity, source_order, value)


def _apply_cascade(
    style: dict[str, _Declaration], declarations: Iterable[tuple[str, _Declaration]]
) -> None:
    for name, declaration in declarations:
        style[name] = max(style.get(name, declaration), declaration)


def _compute_style(element: Element, rules: Styles) -> dict[str, str]:
    """Resolve the cascade over an element's tag, class and id rules and its inline style."""
    style: dict[str, _Declaration] = {}
    tag, attributes = element.tag, element.attributes
    if rules:
        suffixes = [f".{name}" for name in attributes.get("class", "").split()]
        suffixes.append(f"#{attributes.get('id', '')}")
        for selector in rules.keys() & {
            tag,
            *suffixes,
            *(tag + suffix for suffix in suffixes),
        }:
            _apply_cascade(style, rules[selector].items())
    if "style" in attributes:
        _apply_cascade(
            style,
            _rank_declarations(
                _parse_declarations(attributes["style"]), INLINE_STYLE_SPECIFICITY, 0
            ),
        )
    return {name: declaration.value for name, declaration in style.items()}
