"""Tests for Burrows-Wheeler transform merging and substring deduplication against brute force."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from orderlapse.llm import queries
from orderlapse.llm.bwt import MergedShards, transform
from orderlapse.llm.repeats import remove_duplicate_substrings
from tests.compare import values
from tests.llm.corpus import documents, replace_words, generate_text, read_table_rows

STRINGS = st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes)
SHARDS = st.lists(st.lists(STRINGS, min_size=1, max_size=4), min_size=1, max_size=4)


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded, windows):
        removed_mask = bytearray(len(data))
        for offset, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                removed_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def brute_force_report(texts, length, min_words):
    """Yield each text's repeated spans of at least ``length`` bytes or ``min_words`` words."""
    passage_pattern = re.compile(rb"\s*(?:\S+\s+){%d}\S" % (min_words - 1))

    def iter_windows(data):
        for offset in range(len(data)):
            if match := passage_pattern.match(data, offset, offset + length - 1):
                yield offset, match.group()
            if offset + length <= len(data):
                yield offset, data[offset : offset + length]

    encoded = [(text or "").encode() for text in texts]
    windows = [list(iter_windows(data)) for data in encoded]
    window_counts = Counter(
        window for doc_windows in windows for _, window in doc_windows
    )
    for data, doc_windows in zip(encoded, windows):
        repeated_mask = bytearray(len(data))
        for offset, window in doc_windows:
            if window_counts[window] > 1:
                repeated_mask[offset : offset + len(window)] = b"\1" * len(window)
        yield [match.span() for match in re.finditer(b"\1+", repeated_mask)]


def generate_short_words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(count))


def outcome(df):
    rows = df.orderBy("doc_id").collect()
    return [([tuple(span) for span in row.removed], bytes(row.kept)) for row in rows]


def test_bwt_matches_known_example():
    shard = transform([b"banana"])
    assert (shard.symbols, shard.openings) == (b"annb\0aa", [4])


@settings(max_examples=300, deadline=None)
@given(SHARDS, st.integers(1, 12))
def test_merge_sorts_suffixes_and_computes_common_prefix_lengths(shards, length):
    merged = MergedShards([transform(strings) for strings in shards], length)
    suffixes = [s[i:] for strings in shards for s in strings for i in range(len(s))]
    suffix_by_row = dict(zip(merged.rows_by_position(), suffixes, strict=True))
    merged_suffixes = [
        suffix_by_row.get(row, b"")[: merged.depth] for row in merged.interleave
    ]
    assert merged_suffixes == sorted(merged_suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(merged_suffixes, merged_suffixes[1:])
    ]
    assert merged.common_prefixes().tolist() == expected_lcp

    prefix_counts = Counter(
        suffix[:length] for suffix in suffixes if len(suffix) >= length
    )
    assert merged.repeated_starts(length).tolist() == [
        prefix_counts[s[:length]] > 1 for s in suffixes
    ]


@settings(deadline=None)
@given(SHARDS)
def test_merge_preserves_row_order_within_each_shard(shards):
    transforms = [transform(strings) for strings in shards]
    interleave = MergedShards(transforms, 64).interleave
    shard_ids = np.repeat(
        range(len(shards)), [len(shard.symbols) for shard in transforms]
    )
    rows_by_shard = interleave[np.argsort(shard_ids[interleave], kind="stable")]
    assert rows_by_shard.tolist() == list(range(len(interleave)))


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(400, 1 << 19), (100, 3000), (7, 20_000)]
)
def test_removal_matches_brute_force_with_skewed_anchors(spark, length, group_bytes):
    passage = generate_text(1, 90, "fr")
    long_text = generate_text(2, 9000, "de")
    rng = random.Random(0)
    texts = [
        f"{generate_text(10 + n, n, 'fr')}{passage}{generate_text(90 + n, 20, 'fr')}"
        for n in range(40)
    ]
    texts += [
        replace_words(generate_text(3, 300), seed, seed % 5) for seed in range(30)
    ]
    texts += [
        long_text,
        long_text[20_000:50_000],
        f"{generate_text(4, 80)} | {generate_text(4, 80)}",
        None,
        "",
        "short",
    ]
    texts += [
        "x" * length,
        "y" * (length + 1),
        "z" * 20_000,
        "ab " * 500,
        "ab " * 777 + "\0",
    ]
    texts += ["".join(rng.choices("01", k=600)) for _ in range(3)]
    result = remove_duplicate_substrings(documents(spark, texts), length, group_bytes)
    assert outcome(result) == list(brute_force_remove_repeats(texts, length))


@pytest.mark.parametrize(
    ("length", "words", "group_bytes"),
    [(400, 51, 1 << 19), (150, 26, 3000), (9, 2, 20_000)],
)
def test_report_matches_brute_force_and_does_not_affect_removal(
    spark, length, words, group_bytes
):
    passage = generate_short_words(1, words + 2)
    long_text = generate_short_words(2, 5000)
    rng = random.Random(0)
    texts = [
        f"{generate_text(10 + n, n, 'fr')} {passage} {generate_text(90 + n, n % 20)}"
        for n in range(40)
    ]
    texts += [
        replace_words(generate_short_words(3, 300), seed, seed % 7)
        for seed in range(30)
    ]
    texts += [
        long_text,
        long_text[8100:8400],
        generate_short_words(4, 4000),
        passage,
        None,
        "",
        "short",
        " " * 900,
    ]
    texts += [
        f"{generate_short_words(5, words)}|{generate_short_words(5, words)}",
        generate_text(6, 90),
        generate_text(6, 90),
    ]
    texts += ["z" * 9000, "ab " * 500, "c " * words, "d\n" * (words + 1)]
    texts += ["".join(rng.choices("01 \t\r\x1f", k=600)) for _ in range(3)]
    result = remove_duplicate_substrings(
        documents(spark, texts), length, group_bytes, report_words=words
    )
    reported_spans = [
        list(map(tuple, row.repeated)) for row in result.orderBy("doc_id").collect()
    ]
    assert reported_spans == list(brute_force_report(texts, length, words))
    assert outcome(result) == list(brute_force_remove_repeats(texts, length))


def test_short_repeat_over_fifty_words_is_reported_but_not_removed(spark, tmp_path):
    over_limit = generate_short_words(1, 51)
    at_limit = generate_short_words(2, 50)
    texts = [
        f"one\n{over_limit}\ntwo",
        over_limit,
        f"three\n{at_limit}\nfour",
        at_limit,
        generate_short_words(3, 200),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_passages(spark, str(tmp_path))
    assert values(result, "doc_id", "n_removed", "n_repeated") == [
        (0, 0, 251),
        (1, 0, 251),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_matches_do_not_span_documents_and_may_split_multibyte_characters(spark):
    texts = ["ab", "cd", "abcd", "xyzé", "xyzè"]
    assert outcome(remove_duplicate_substrings(documents(spark, texts), 4)) == [
        ([], b"ab"),
        ([], b"cd"),
        ([], b"abcd"),
        ([(0, 4)], b"\xa9"),
        ([(0, 4)], b"\xa8"),
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "same row"),
        (1, "same row"),
        (1, "unique"),
        (None, "a shared"),
        (2, "shared!"),
    ]
    colliding_cols = {
        name: lit(name) for name in ("kept", "removed", "_id", "start", "data")
    }
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        colliding_cols
    )
    result = remove_duplicate_substrings(df, 5)
    assert result.columns == df.columns
    assert values(result, "doc_id", col("kept").cast("string"), "_id") == [
        (None, "a ", "_id"),
        (1, "", "_id"),
        (1, "", "_id"),
        (1, "unique", "_id"),
        (2, "!", "_id"),
    ]
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_table_rows(data_dir, "documents")
    texts = [row["text"] for row in rows]
    expected = []
    reports = brute_force_report(texts, 400, 51)
    for row, (spans, remaining), report in zip(
        rows, brute_force_remove_repeats(texts, 400), reports
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        n_repeated = sum(stop - start for start, stop in report)
        expected.append(
            (row["doc_id"], size, size - len(remaining), len(spans), digest, n_repeated)
        )
    result = queries.repeated_passages(spark, data_dir)
    assert values(result, *result.columns) == sorted(expected)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + [
        "string",
        "bigint",
    ]
