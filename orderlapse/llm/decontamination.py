"""Detect benchmark contamination in training text, including edited or partly paraphrased items.

Rare word n-grams from the benchmark items serve as seeds. Corpus passages are joined to items on
these seeds, and each candidate pair is scored with Smith-Waterman alignment. The corpus is never
shuffled and is scanned twice: once to count seeds, and once to extract passages around rare seeds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    cume_dist,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    size,
    struct,
)

from orderlapse.llm.alignment import GAP, MATCH, align
from orderlapse.llm.arrays import (
    changes,
    lengths_to_offsets,
    to_padded_matrix,
    positions_in_runs,
    iter_slices_by_size,
    iter_text_slices,
)
from orderlapse.llm.frames import settle, exclude_doc_ids
from orderlapse.llm.words import (
    PUNCTUATION_TRANSLATION,
    Hashes,
    hash_ngrams,
    hash_words,
)
from orderlapse.sources.scratch import passing_steps

# Fixed at 8 MB regardless of benchmark size. The join on seed removes false positives.
BLOOM_FILTER_BITS = 1 << 26
# A seed is common if it is in its item's most frequent quartile and its count exceeds this.
MAX_RARE_SEED_COUNT = 8
COMMON_SEED_FRACTION = 0.25
ALIGNMENT_BATCH_CELLS = 1 << 15
# Non-ASCII whitespace and punctuation: Latin-1, General Punctuation, and CJK.
UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}]"
)
# Scripts written without spaces; each character is tokenized as a word.
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    seed_words: int = 3,
) -> DataFrame:
    """Return matching pairs of ``documents`` (doc_id, text) and ``benchmark`` (item_id, text).

    Each row contains doc_id, item_id, the ``score`` of their best alignment, and the aligned word
    range [``start_word``, ``stop_word``) in the document. Ties go to the earliest passage. A full
    copy scores 1; half an item, or a copy with a third of its words replaced, scores 0.5. Case and
    punctuation are ignored. A pair is aligned only if it shares a rare n-gram of ``seed_words``
    words. At least three quarters of an item's n-grams are always retained, so it remains
    detectable no matter how often it appears in the corpus.

    Texts are never truncated. Null texts, and texts or items shorter than a seed, never match.
    Results are deduplicated by id, including null ids. Other columns are ignored. If either input
    is empty, the result is empty.
    """
    if not 0 < min_score <= 1 or seed_words < 1:
        raise ValueError(
            "min_score must be above 0 and up to 1, and seed_words positive"
        )
    alignment = struct("score", "start_word", "stop_word")
    best_alignment = min_by(
        alignment, struct(-col("score"), "start_word", "stop_word")
    ).alias("best")
    with passing_steps():
        aligned_df = _align_candidates(
            _find_candidate_pairs(documents, benchmark, min_score, seed_words),
            min_score,
        )
        matches_df = aligned_df.groupBy("doc_id", "item_id").agg(best_alignment)
        return settle(matches_df.select("doc_id", "item_id", "best.*"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Drop rows whose doc_id is reported by :func:`find_contamination`, preserving all columns."""
    return exclude_doc_ids(
        documents, find_contamination(documents, benchmark, min_score)
    )


def _find_candidate_pairs(
    documents: DataFrame, benchmark: DataFrame, min_score: float, seed_words: int
) -> DataFrame:
    """Return passage-item pairs that share a rare seed, with the word hashes of both."""
    items_df = settle(_hash_benchmark_items(benchmark, seed_words))
    seeds_df = items_df.select("item", explode(array_distinct("seeds")).alias("seed"))
    rare_seeds_df = settle(
        _filter_rare_seeds(
            seeds_df, _count_seeds(documents, _build_bloom_filter(seeds_df), seed_words)
        )
    )

    # An alignment longer than max_span has too many insertions to reach min_score.
    max_item_length = items_df.agg(F.max(size("item_words"))).first()[0] or 1
    max_span = math.ceil(max_item_length * (1 + (1 - min_score) * MATCH / -GAP))
    passages_df = settle(
        _extract_candidate_passages(
            documents, _build_bloom_filter(rare_seeds_df), seed_words, max_span
        )
    )
    return (
        passages_df.select("passage", explode("seeds").alias("seed"))
        .join(rare_seeds_df, "seed")
        .select("passage", "item")
        .distinct()
        .join(passages_df.drop("seeds"), "passage")
        .join(items_df.drop("seeds"), "item")
    )


def _sanitize_text() -> Column:
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def _hash_words_and_seeds(
    batch: pa.RecordBatch, seed_words: int
) -> Iterator[tuple[slice, Hashes, Hashes]]:
    for row_slice in iter_text_slices(batch["text"]):
        cleaned = pc.replace_substring_regex(
            batch["text"][row_slice], UNICODE_PUNCTUATION_PATTERN, " "
        )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(cleaned), UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
        words = hash_words(
            normalized.cast(pa.binary()).to_pylist(), PUNCTUATION_TRANSLATION
        )
        yield row_slice, words, hash_ngrams(words, seed_words)


def _hash_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, words, seeds in _hash_words_and_seeds(batch, seed_words):
                columns = [
                    batch["item_id"][row_slice],
                    _to_list_array(*words),
                    _to_list_array(*seeds),
                ]
                yield pa.record_batch(columns, names=["item_id", "item_words", "seeds"])

    schema = f"{_columns_to_ddl(benchmark, 'item_id')}, item_words array<long>, seeds array<long>"
    hashed_df = benchmark.select("item_id", _sanitize_text()).mapInArrow(
        hash_items, schema
    )
    return hashed_df.withColumn("item", monotonically_increasing_id())


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter with one bit set per seed, packed into 64-bit integers."""
    bit_index = pmod("seed", lit(BLOOM_FILTER_BITS)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    masks_by_index = (
        seeds_df.groupBy(shiftright(bit_index, 6)).agg(bit_or(mask)).toArrow()
    )
    bloom_filter = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bloom_filter[masks_by_index[0].to_numpy()] = masks_by_index[1].to_numpy()
    return bloom_filter


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    bit_indices = seeds.view(np.int64) & (BLOOM_FILTER_BITS - 1)
    return np.flatnonzero(bloom_filter[bit_indices >> 6] >> (bit_indices & 63) & 1)


def _count_seeds(
    documents: DataFrame, bloom_filter: np.ndarray, seed_words: int
) -> DataFrame:
    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, seeds in _hash_words_and_seeds(batch, seed_words):
                hits = seeds.values[
                    _probe_bloom_filter(seeds.values, bloom_filter)
                ].view(np.int64)
                yield pa.record_batch(
                    [*np.unique(hits, return_counts=True)], names=["seed", "n"]
                )

    partial_counts_df = documents.select(_sanitize_text()).mapInArrow(
        count_seeds, "seed long, n long"
    )
    return partial_counts_df.groupBy("seed").agg(F.sum("n").alias("n"))


def _filter_rare_seeds(seeds_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    frequency_window = Window.partitionBy("item").orderBy(col("n").desc(), "seed")
    return (
        seeds_df.join(counts_df.hint("rebalance"), "seed", "left")
        .fillna(0, "n")
        .withColumn("share", cume_dist().over(frequency_window))
        .filter(
            (col("n") <= MAX_RARE_SEED_COUNT) | (col("share") > COMMON_SEED_FRACTION)
        )
        .select("item", "seed")
    )


def _extract_candidate_passages(
    documents: DataFrame, bloom_filter: np.ndarray, seed_words: int, chunk_size: int
) -> DataFrame:
    """Extract each chunk of ``chunk_size`` words where a seed starts, plus its adjacent chunks."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, words, seeds in _hash_words_and_seeds(batch, seed_words):
                hits = _probe_bloom_filter(seeds.values, bloom_filter)
                doc_indices = np.searchsorted(seeds.offsets, hits, "right") - 1
                chunk_indices = (hits - seeds.offsets[doc_indices]) // chunk_size
                group_starts = np.flatnonzero(
                    changes(doc_indices) | changes(chunk_indices)
                )
                doc_indices = doc_indices[group_starts]
                chunk_indices = chunk_indices[group_starts]
                starts = np.maximum(chunk_indices - 1, 0) * chunk_size
                lengths = (
                    np.minimum(
                        (chunk_indices + 2) * chunk_size,
                        np.diff(words.offsets)[doc_indices],
                    )
                    - starts
                )
                word_indices = np.repeat(
                    words.offsets[doc_indices] + starts, lengths
                ) + positions_in_runs(lengths)
                columns = {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "offset": starts,
                    "words": _to_list_array(
                        words.values[word_indices], lengths_to_offsets(lengths)
                    ),
                    "seeds": _to_list_array(
                        seeds.values[hits], np.append(group_starts, len(hits))
                    ),
                }
                yield pa.record_batch(columns)

    schema = f"{_columns_to_ddl(documents, 'doc_id')}, offset long, words array<long>, seeds array<long>"
    passages_df = documents.select("doc_id", _sanitize_text()).mapInArrow(
        extract_passages, schema
    )
    return passages_df.withColumn("passage", monotonically_increasing_id())


def _align_candidates(pairs_df: DataFrame, min_score: float) -> DataFrame:
    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.take(
                pc.sort_indices(batch["item_words"].value_lengths())
            )
            max_passage_length = pc.max(batch["words"].value_lengths()).as_py()
            for row_slice in iter_slices_by_size(
                [max_passage_length] * len(batch), ALIGNMENT_BATCH_CELLS
            ):
                sub_batch = sorted_batch[row_slice]
                item_lengths = sub_batch["item_words"].value_lengths().to_numpy()
                item_matrix = to_padded_matrix(
                    sub_batch["item_words"], item_lengths.max(), filler=1
                )
                alignments = align(
                    item_matrix,
                    to_padded_matrix(sub_batch["words"], max_passage_length),
                )
                offsets = sub_batch["offset"].to_numpy()
                columns = {
                    "doc_id": sub_batch["doc_id"],
                    "item_id": sub_batch["item_id"],
                    "score": alignments.points / (MATCH * item_lengths),
                    "start_word": offsets + alignments.start,
                    "stop_word": offsets + alignments.stop,
                }
                yield pa.record_batch(columns)

    schema = f"{_columns_to_ddl(pairs_df, 'doc_id', 'item_id')}, score double, start_word long, stop_word long"
    return pairs_df.mapInArrow(align_pairs, schema).filter(col("score") >= min_score)


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


def _columns_to_ddl(df: DataFrame, *columns: str) -> str:
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in columns
    )
