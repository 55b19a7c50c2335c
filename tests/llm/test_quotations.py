"""Tests for quotation linking on synthetic message archives."""

import random
import textwrap

from pyspark.sql.functions import lit

from orderlapse.llm import quotations
from orderlapse.llm.quotations import build_conversations, link_quotations
from tests.compare import values
from tests.llm.corpus import get_executed_plan, generate_text

SCHEMA = "message_id string, sent long, role string, text string"


def make_messages_df(spark, texts):
    return spark.createDataFrame(
        [(f"m{n}", n, "user", t) for n, t in enumerate(texts)], SCHEMA
    )


def quoted(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def chains(conversations):
    rows = conversations.collect()
    return sorted(
        ([message.number for message in row.messages], row.replies_to) for row in rows
    )


def test_reconstructs_random_reply_trees(spark):
    rng = random.Random(1)
    bodies = []
    full_texts = []
    parents = []
    for n in range(120):
        bodies.append(
            f"{generate_text(n, 9)}\n{generate_text(-n - 1000, 4, 'fr')}\n\n{generate_text(500 + n, 5, 'de')}"
        )
        parents.append(rng.randrange(n) if n % 10 else None)
        if parents[n] is None:
            full_texts.append(bodies[n])
        else:
            quote = (
                f"On day {parents[n]}, someone wrote:\n{quoted(full_texts[parents[n]])}"
            )
            full_texts.append("\n\n".join([bodies[n], quote][:: rng.choice([1, -1])]))
    linked_df = link_quotations(make_messages_df(spark, full_texts), stretch=16)
    assert values(linked_df, "number", "parent", "text") == list(
        zip(range(120), parents, bodies)
    )

    reply_chains = chains(build_conversations(linked_df))
    assert sorted(number for chain, _ in reply_chains for number in chain) == list(
        range(120)
    )
    for chain, replies_to in reply_chains:
        assert [parents[number] for number in chain] == [replies_to, *chain[:-1]]
        assert all(parents.index(a) == b for a, b in zip(chain, chain[1:]))


def test_links_rewrapped_trimmed_nested_and_ambiguous_quotes(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 8)
    cases = [
        (first, None, None),
        (f"{second}\n{generate_text(3, 8)}", None, None),
        (
            quoted(textwrap.fill(first.upper(), 25)).replace("\n", "\r\n")
            + "\r\nrewrapped",
            0,
            1,
        ),
        (f">{second}\ntrimmed to a line", 1, 1),
        (f"> a lost message\n>> {first}\nbridged", 0, 2),
        (f"> {second}\na little\n> {first}\nand a lot", 0, 1),
        ("Thanks!", None, None),
        ("Thanks!", None, None),
        ("> thanks\nthe latest writer", 7, 1),
        ("> not yet written\ntoo early", None, None),
        ("not yet written", None, None),
        ("echo\n> echo", None, None),
    ]
    linked_df = link_quotations(
        make_messages_df(spark, [text for text, _, _ in cases]), stretch=4
    )
    rows = linked_df.orderBy("number").collect()
    assert [(row.parent, row.quote_level) for row in rows] == [
        case[1:] for case in cases
    ]
    assert rows[5].text == "a little\n\nand a lot"


def test_splits_long_conversation_into_parts(spark):
    texts = [f"turn {n}\n> turn {n - 1}" for n in range(70)]
    conversations = build_conversations(
        link_quotations(make_messages_df(spark, texts)), part_turns=32
    )
    assert values(conversations, "conversation", "part") == [(0, 0), (0, 1), (0, 2)]
    assert chains(conversations) == [
        (list(range(32)), None),
        (list(range(32, 64)), 31),
        (list(range(64, 70)), 63),
    ]


def test_preserves_all_edge_case_messages(spark):
    long_text = "\n".join(generate_text(n, 10) for n in range(3000))
    rows = [(None, None, None, None), ("a", 1, "user", ""), ("b", 2, "user", long_text)]
    rows += [
        ("c", 3, "assistant", f"{quoted(long_text)}\n{'>' * 9000}\nAs I wrote:\nyes")
    ] * 2
    colliding_cols = {"number": lit(0), "level": lit(1)}
    messages_df = spark.createDataFrame(rows, SCHEMA).withColumns(colliding_cols)
    linked_df = link_quotations(messages_df)
    assert values(linked_df, "number", "parent", "text") == [
        (0, None, ""),
        (1, None, ""),
        (2, None, long_text),
        (3, 2, "As I wrote:\nyes"),
        (4, 2, "As I wrote:\nyes"),
    ]
    reply_chains = chains(build_conversations(linked_df))
    assert reply_chains == [([0], None), ([1], None), ([2, 3], None), ([4], 2)]
    assert build_conversations(link_quotations(messages_df.limit(0))).count() == 0


def test_strips_attribution_only_when_followed_by_deeper_quote(spark):
    cases = {
        "Sam wrote:\n> a\nb": "b",
        "Sam said:  \r\r> a\rb": "b",
        "Sam wrote:\n\n\n> a": "Sam wrote:",
        "Sam wrote:\nb\n> a": "Sam wrote:\nb",
        "Sam wrote: no\n> a": "Sam wrote: no",
        "b\nSam wrote:": "b\nSam wrote:",
    }
    linked_df = link_quotations(
        make_messages_df(spark, [*cases, "yes", "> yes\n> Kim wrote:\n>> lost\nno"])
    )
    *rows, _, reply = linked_df.orderBy("number").collect()
    assert [row.text for row in rows] == list(cases.values())
    assert reply.parent == len(cases)


def test_does_not_use_python_udfs_or_materialize_quoted_text(spark, monkeypatch):
    plans = []
    materialized_rows = []
    original_settle = quotations.settle

    def settle_spy(df):
        plans.append(get_executed_plan(df))
        materialized_df = original_settle(df)
        materialized_rows.extend(materialized_df.collect())
        return materialized_df

    monkeypatch.setattr(quotations, "settle", settle_spy)
    linked_df = link_quotations(make_messages_df(spark, ["a", "> a\n>> hearsay\nb"]))
    plans.append(get_executed_plan(build_conversations(linked_df)))
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )
    assert materialized_rows and "hearsay" not in str(materialized_rows)
