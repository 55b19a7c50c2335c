"""Tests for local alignment (against a Smith-Waterman reference) and detection of injected leaks."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderlapse.llm import queries
from orderlapse.llm.alignment import GAP, MATCH, MISMATCH, align
from orderlapse.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import values
from tests.llm.corpus import documents, replace_words, generate_text, read_table_rows

SEQUENCES = st.lists(st.integers(2, 5), min_size=1, max_size=14)
BENCHMARK_ITEMS = [generate_text(1000 + n, 40) for n in range(4)]


def best_alignment_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal = prev_row[j] + (MATCH if item_word == passage_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[j + 1] + GAP, row[-1] + GAP))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def tokens(text):
    return re.findall(r"\w+", text.lower())


def benchmark(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


def make_contaminated_text(seed, leak):
    return f"{generate_text(seed, 37 * seed % 200)} {leak} {generate_text(-seed - 500, 60)}"


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_and_span_match_reference(item, passage):
    alignment = align(np.array([[*item, 1, 1]]), np.array([[*passage, 0]]))
    aligned_span = passage[alignment.start[0] : alignment.stop[0]]
    assert (
        alignment.points[0]
        == best_alignment_score(item, passage)
        == best_alignment_score(item, aligned_span)
    )


def test_edited_copy_scores_match_all_pairs_alignment(spark):
    item_words = BENCHMARK_ITEMS[2].split()
    leaks = [
        BENCHMARK_ITEMS[0],
        "“" + BENCHMARK_ITEMS[0].upper().replace(" ", ",\n") + "…”",
        *(
            replace_words(BENCHMARK_ITEMS[1], num_edits, num_edits)
            for num_edits in (2, 6, 10, 25)
        ),
        " ".join(word for n, word in enumerate(item_words) if n % 6),
        " ".join(
            word if n % 4 else f"{word} indeed" for n, word in enumerate(item_words)
        ),
        " ".join(item_words[25:] + item_words[:25]),
        " ".join(item_words[:8]),
        f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[3]}",
        "",
    ]
    texts = [make_contaminated_text(n, leak) for n, leak in enumerate(leaks)]
    scores = [
        (
            doc_id,
            item_id,
            best_alignment_score(tokens(item), tokens(text)) / (MATCH * 40),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
    ]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
    )
    expected = [row for row in scores if row[2] >= 0.5]
    assert values(result, "doc_id", "item_id", "score") == expected
    assert {doc_id for doc_id, _, _ in expected} == {0, 1, 2, 3, 4, 6, 7, 8, 10}


def test_finds_items_regardless_of_leak_frequency_or_offset(spark):
    texts = [make_contaminated_text(n, BENCHMARK_ITEMS[0]) for n in range(80)] + [
        f"{generate_text(7, 70_000)} {BENCHMARK_ITEMS[1]}"
    ]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
    )
    rows = values(result, "doc_id", "item_id", "start_word", "stop_word")
    assert rows[:-1] == [(n, 0, 37 * n % 200, 37 * n % 200 + 40) for n in range(80)]
    assert rows[-1] == (80, 1, 70_000, 70_040)


def test_finds_cjk_items_in_text_with_invalid_utf8(spark):
    item = "".join(map(chr, range(0x4E00, 0x4E14)))
    # The invalid UTF-8 byte is intentional.
    raw_bytes = b"\xff " + f"前{item[:9]}改{item[10:]}後".encode()
    docs_df = documents(spark, [""]).withColumn("text", lit(raw_bytes).cast("string"))
    assert values(find_contamination(docs_df, benchmark(spark, [item])), "score") == [
        37 / 40
    ]


def test_handles_edge_case_documents_and_items(spark):
    rows = [
        (1, BENCHMARK_ITEMS[0]),
        (1, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    colliding_columns = {
        name: lit(name) for name in ("score", "item_id", "seeds", "leaked")
    }
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        colliding_columns
    )
    items = [
        (7, BENCHMARK_ITEMS[0]),
        (7, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
        (8, None),
        (9, "two words"),
    ]
    items = spark.createDataFrame(items, "item_id long, text string")
    actual = values(find_contamination(docs_df, items), "doc_id", "item_id")
    assert actual == [(None, None), (None, 7), (1, None), (1, 7)]
    clean_df = drop_contaminated(docs_df, items)
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        docs_df.columns,
        [2, 3, 4],
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]
)
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert (
        find_contamination(documents(spark, texts), benchmark(spark, items)).count()
        == 0
    )


def test_benchmark_leaks_query_matches_substring_search(spark, sample_folder):
    def read_normalized_texts(table_name, id_col):
        rows = read_table_rows(sample_folder, table_name)
        return [(row[id_col], " ".join(tokens(row["text"]))) for row in rows]

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    actual = values(queries.benchmark_leaks(spark, sample_folder), "doc_id", "item_id")
    assert expected and actual == sorted(expected)
