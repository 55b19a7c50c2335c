"""Reconstruct conversation threads from a message archive and strip the quoted text.

Mailing lists and forums often lose their reply headers, but a reply still quotes its parent.
Each quoted passage is hashed and joined to its source message to recover the reply order. This
module uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from orderlapse.llm.frames import integer_divide, settle
from orderlapse.llm.numbering import number_rows, row_hash
from orderlapse.sources.scratch import passing_steps

QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
# Matches the end of a line like "On Monday, Sam wrote:", dropped if a deeper quote follows it.
ATTRIBUTION_PATTERN = r"(?:wrote|writes|said): {0,4}\z"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"
# Minimum number of alphanumeric characters for a line to be matched apart from its paragraph.
MIN_LINE_LETTERS = 16
# Caps the consecutive messages in a passage's window partition, limiting skew from common passages.
MESSAGES_PER_BUCKET = 1024
LINKED_COLUMNS = ("number", "message_id", "role", "text", "parent", "quote_level")


def link_quotations(
    messages: DataFrame, stretch: int = MESSAGES_PER_BUCKET
) -> DataFrame:
    """Find the parent of each message in ``messages`` (message_id, sent, role, text).

    Returns one row per message: its ``number`` when ordered by the integer ``sent``, message_id,
    role, its ``text`` without quotes or attribution lines, the number of its ``parent``, and the
    ``quote_level`` at which the parent is quoted.

    A line's quote level is its number of leading ``>`` markers. Paragraphs and single lines are
    matched on their lowercased alphanumeric characters, so quotes may be rewrapped or trimmed to a
    few lines. A quoted passage is attributed to the latest earlier message that has it unquoted.
    The parent is the message quoted at the lowest level, so a reply to a missing message links to
    the message that one quoted. Ties go to the most quoted message, then the latest. A message with
    no matching quotes has no parent.

    Null text is treated as empty, and texts may be any length. Null ``sent`` sorts first, and ties
    are broken by a hash. Every row counts as a message, including duplicates and rows with a null
    message_id or role. Other columns are ignored, and empty input produces empty output.

    ``messages`` is read once. Quoted text is never shuffled or stored, only its hashes are.
    """
    with passing_steps():
        parsed = settle(_parse_messages(messages))
        metadata = parsed.select("row", "sent", "tie", "passages")
        ordered = number_rows(metadata, [col("sent"), col("tie")], "number").rows
        numbered = settle(ordered.select("row", "number", "passages"))
        quotes = _find_quote_sources(
            numbered.select("number", inline("passages")), stretch
        )
        links = numbered.select("row", "number").join(
            _choose_parents(quotes), "number", "left"
        )
        return settle(parsed.join(links, "row").select(*LINKED_COLUMNS))


def build_conversations(linked_messages: DataFrame, part_turns: int = 256) -> DataFrame:
    """Group the output of :func:`link_quotations` into reply chains, each message in exactly one.

    The first reply to a message continues its conversation; every other reply starts a new one.
    Each row has ``conversation`` (the number of its first message), ``part``, the number of the
    message that the part ``replies_to``, and ``messages`` (turn, number, message_id, role, text) in
    reply order. Long conversations are split into parts of ``part_turns`` messages to bound the
    row size.
    """
    first_replies = (
        linked_messages.filter(col("parent").isNotNull())
        .groupBy(col("parent").alias("head"))
        .agg(F.min("number").alias("number"))
    )
    turns = linked_messages.join(
        _compute_chain_positions(first_replies), "number", "left"
    ).withColumns(
        {"conversation": coalesce("head", "number"), "turn": coalesce("turn", lit(0))}
    )
    message = struct("turn", "number", "message_id", "role", "text")
    return turns.groupBy(
        "conversation", integer_divide(col("turn"), part_turns).alias("part")
    ).agg(
        min_by("parent", "turn").alias("replies_to"),
        sort_array(collect_list(message)).alias("messages"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into unquoted ``text``, ``passages``, a ``tie`` hash and a unique ``row``."""
    projected = messages.select("message_id", "sent", "role", "text")
    lines = col("lines")
    return (
        projected.withColumns(
            {"tie": row_hash(projected), "lines": _lines(coalesce("text", lit("")))}
        )
        .withColumn("lines", _drop_attributions(lines))
        .withColumns(
            {
                "text": _extract_unquoted_text(lines),
                "passages": _extract_passages(lines),
            }
        )
        .withColumn("row", monotonically_increasing_id())
        .drop("lines")
    )


def _lines(text: Column) -> Column:
    """Parse each line into raw text (``written``), quote ``level`` and normalised ``content``."""

    def parse_line(line: Column) -> Column:
        markers = translate(regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), " \t", "")
        # Most removed characters are spaces, which are much cheaper to strip without a regex.
        alnum = regexp_replace(replace(line, lit(" ")), NON_ALPHANUMERIC_PATTERN, "")
        return struct(
            line.alias("written"),
            length(markers).alias("level"),
            lower(alnum).alias("content"),
        )

    lines = when(text.contains("\r"), split(text, r"\r\n?|\n")).otherwise(
        split(text, "\n")
    )
    return transform(lines, parse_line)


def _drop_attributions(lines: Column) -> Column:
    """Drop attribution lines followed by a deeper quote, either directly or after a blank line."""

    def should_keep(line: Column, i: Column) -> Column:
        next_line = get(lines, i + 1)
        after_next = get(lines, i + 2)
        next_is_blank = next_line["written"].rlike(QUOTE_PREFIX_PATTERN + r"\z")
        precedes_quote = (next_line["level"] > line["level"]) | (
            (after_next["level"] > line["level"]) & next_is_blank
        )
        return ~(
            precedes_quote.eqNullSafe(True) & line["written"].rlike(ATTRIBUTION_PATTERN)
        )

    return F.filter(lines, should_keep)


def _extract_unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, replacing each quote between them with one blank line."""
    unquoted = transform(
        lines, lambda line: when(line["level"] == 0, line["written"]).otherwise("")
    )
    return btrim(
        regexp_replace(array_join(unquoted, "\n"), "\n\n\n+", "\n\n"), lit(" \t\n")
    )


def _extract_passages(lines: Column) -> Column:
    """Extract paragraphs and long lines as structs of quote level, digest and letter count."""

    def starts_paragraph(line: Column, i: Column) -> Column:
        prev_line = get(lines, i - 1)
        return (
            (i == 0)
            | (line["level"] != prev_line["level"])
            | (prev_line["content"] == "")
        )

    def add_paragraph_break(line: Column, i: Column) -> Column:
        return concat(
            when((i > 0) & starts_paragraph(line, i), "\n").otherwise(""),
            line["content"],
        )

    contents = split(array_join(transform(lines, add_paragraph_break), ""), "\n")
    paragraphs = zip_with(
        F.filter(lines, starts_paragraph)["level"], contents, _build_passage_struct
    )
    line_passages = transform(
        lines, lambda line: _build_passage_struct(line["level"], line["content"])
    )
    return concat(
        F.filter(paragraphs, lambda passage: passage["letters"] > 0),
        F.filter(line_passages, lambda passage: passage["letters"] >= MIN_LINE_LETTERS),
    )


def _build_passage_struct(level: Column, content: Column) -> Column:
    digest = xxhash64(content)
    n_letters = length(content)
    return struct(
        level.alias("level"), digest.alias("digest"), n_letters.alias("letters")
    )


def _find_quote_sources(passages: DataFrame, stretch: int) -> DataFrame:
    """Match each quoted passage to its ``source``: the latest earlier message that has it unquoted.

    Messages are grouped into buckets of size ``stretch``. The lookup checks the quote's own bucket
    first, then falls back to the latest source in the preceding buckets.
    """
    latest_source = F.max(when(col("level") == 0, col("number")))
    passage_keys = ["digest", "letters"]
    bucket_keys = [*passage_keys, "stretch"]
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("number")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_buckets_window = (
        Window.partitionBy(*passage_keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = passages.withColumn("stretch", integer_divide(col("number"), stretch))
    fallback_sources = (
        passages.groupBy(*bucket_keys)
        .agg(latest_source.alias("last"))
        .select(*bucket_keys, F.max("last").over(prior_buckets_window).alias("far"))
        .filter(col("far").isNotNull())
    )
    return (
        passages.withColumn("near", latest_source.over(bucket_window))
        .filter(col("level") > 0)
        .join(fallback_sources, bucket_keys, "left")
        .withColumn("source", coalesce("near", "far"))
        .filter(col("source").isNotNull())
    )


def _choose_parents(quotes: DataFrame) -> DataFrame:
    """Select each reply's parent and quote_level by lowest level, then most letters quoted."""
    candidates = quotes.groupBy("number", "source", "level").agg(
        F.sum("letters").alias("letters")
    )
    parent = struct(col("source").alias("parent"), col("level").alias("quote_level"))
    best_parent = min_by(parent, struct("level", -col("letters"), -col("source")))
    return (
        candidates.groupBy("number")
        .agg(best_parent.alias("best"))
        .select("number", "best.*")
    )


def _compute_chain_positions(links: DataFrame) -> DataFrame:
    """Find each message's chain root and ``turn``, given links (number, head) that form chains.

    Uses pointer jumping, which doubles the distance covered in each iteration. Unresolved pointers
    never share a target, so the joins are free of skew regardless of chain length.
    """
    initial_state = {"turn": lit(1).cast("long"), "done": lit(False)}
    with passing_steps() as keep_last:
        pointers = settle(links.select("number", "head").withColumns(initial_state))
        while not pointers.filter(~col("done")).isEmpty():
            pointers = settle(
                pointers.filter("done").unionByName(_jump_pointers(pointers))
            )
            keep_last()
    return pointers.drop("done")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its target's target, marking it done at the chain root."""
    next_pointers = pointers.toDF("head", "next_head", "next_turn", "next_done")
    joined = pointers.filter(~col("done")).join(next_pointers, "head", "left")
    return joined.select(
        "number",
        coalesce("next_head", "head").alias("head"),
        (col("turn") + coalesce("next_turn", lit(0))).alias("turn"),
        coalesce("next_done", lit(True)).alias("done"),
    )
