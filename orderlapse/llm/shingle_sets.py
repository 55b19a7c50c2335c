"""Per-document word shingle sets, ranked under several global orderings for prefix filtering.

Every ordering puts rare shingles first, which requires each shingle's document frequency across
the corpus. One row per shingle would shuffle many times the corpus size, so documents are
hash-partitioned into blocks instead. Each block pre-aggregates its shingle counts and sends them,
packed, to their hash buckets. Each bucket sums the counts and returns one byte per shingle to each
block. A shingle is therefore shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from orderlapse.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    pack_binary,
    iter_text_slices,
    unpack_binary,
)
from orderlapse.llm.frames import get_shuffle_partitions, to_utf8_bytes
from orderlapse.llm.words import WHITESPACE_TRANSLATION, Hashes, hash_ngrams, hash_words

HALF_HASH_BITS = np.uint64(32)
TIER_BITS = np.uint64(6)
PARITY_WORDS = 8

PROFILE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "commonness": pa.float64(),
        "shared": pa.list_(pa.int64()),
        "n_shared": pa.int64(),
        "parity": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
    }
)


def profile_documents(
    documents: DataFrame,
    width: int,
    threshold: Fraction,
    n_orderings: int,
    block_bytes: int,
) -> DataFrame:
    """Return one row per doc_id with its ``id`` and the ``size`` of its shingle set.

    The other columns are null if too many shingles are unique to the document for it to reach
    ``threshold`` similarity with any other. Otherwise, ``shared`` holds the ``n_shared`` shingles
    that may occur elsewhere, and ``prefixes`` holds those in each ordering's prefix, which any
    similar set must overlap. ``digest`` is a hash of the full set, and ``commonness`` increases
    with the document frequency of its shingles. Each shared shingle flips one bit of ``parity``,
    so the Hamming distance of two parities is a lower bound on the number of differing shingles.
    """
    texts = documents.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("id"), to_utf8_bytes("text").alias("data")
    )
    total_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(documents)
    )

    def group_by_block() -> GroupedData:
        return texts.withColumn("block", pmod(xxhash64("id"), lit(n_blocks))).groupBy(
            "block"
        )

    def count_in_block(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, width, n_blocks)

    def profile_block(block: pa.Table, block_tiers: pa.Table) -> pa.Table:
        return _profile_block(block, block_tiers, width, threshold, n_orderings)

    frequency_tiers = (
        group_by_block()
        .applyInArrow(
            count_in_block, "block long, bucket long, marks binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(_compute_frequency_tiers, "block long, bucket long, tiers binary")
    )
    cogrouped = group_by_block().cogroup(frequency_tiers.groupBy("block"))
    return cogrouped.applyInArrow(profile_block, from_arrow_schema(PROFILE_SCHEMA))


def _build_shingle_sets(block: pa.Table, width: int) -> tuple[list[int], Hashes]:
    """Return a block's distinct ids and, for each id, the sorted shingle set of all its texts."""
    sets: dict[int, np.ndarray] = {}
    for batch in iter_text_slices(block["data"]):
        words = hash_words(block["data"][batch].to_pylist(), WHITESPACE_TRANSLATION)
        shingles = hash_ngrams(words, width, keep_short=True)
        for i, doc_id in enumerate(block["id"][batch].to_pylist()):
            merged = np.sort(
                np.append(sets[doc_id], shingles.of(i))
                if doc_id in sets
                else shingles.of(i)
            )
            sets[doc_id] = merged[changes(merged)]
    arrays = list(sets.values())
    return list(sets), Hashes(
        np.concatenate(arrays), lengths_to_offsets([len(a) for a in arrays])
    )


def _count_block_shingles(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count the documents per shingle in a block and return one packed row per bucket.

    The high 32 bits of a hash select the bucket, and the low 32 bits are its fingerprint within
    the bucket. Shingles with colliding fingerprints are counted together. This inflates their
    frequency equally for every block, which changes their rank but loses no matches.
    """
    shingles, counts = np.unique(
        _build_shingle_sets(block, width)[1].values, return_counts=True
    )
    buckets = (
        (shingles >> HALF_HASH_BITS) * np.uint64(n_buckets) >> HALF_HASH_BITS
    ).astype(np.int64)
    bucket_starts = np.flatnonzero(changes(buckets))
    offsets = np.append(bucket_starts, len(shingles))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "bucket": buckets[bucket_starts],
            "marks": pack_binary(shingles.astype(np.uint32), offsets),
            "counts": pack_binary(counts.astype(np.uint32), offsets),
        }
    )


def _compute_frequency_tiers(cells: pa.Table) -> pa.Table:
    """Compute each shingle's tier as ceil(log2(document frequency)), so tier 0 means unique."""
    fingerprints, offsets = unpack_binary(cells["marks"], np.uint32)
    ranks = _dense_ranks(fingerprints)
    doc_frequencies = np.bincount(ranks, unpack_binary(cells["counts"], np.uint32)[0])
    tiers = np.ceil(np.log2(doc_frequencies)).astype(np.uint8)[ranks]
    return cells.select(["block", "bucket"]).append_column(
        "tiers", pack_binary(tiers, offsets)
    )


def _profile_block(
    block: pa.Table,
    block_tiers: pa.Table,
    width: int,
    threshold: Fraction,
    n_orderings: int,
) -> pa.Table:
    ids, sets = _build_shingle_sets(block, width)
    tier_lookup = unpack_binary(block_tiers.sort_by("bucket")["tiers"], np.uint8)[0]
    tiers = Hashes(tier_lookup[_dense_ranks(sets.values)], sets.offsets)
    rows = [
        {"id": doc_id}
        | _profile_shingle_set(sets.of(i), tiers.of(i), threshold, n_orderings)
        for i, doc_id in enumerate(ids)
    ]
    return pa.Table.from_pylist(rows, PROFILE_SCHEMA)


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based dense rank, using a third of the memory of ``np.unique``."""
    order = values.argsort()
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(changes(values[order]), dtype=np.int32) - 1
    return ranks


def _profile_shingle_set(
    shingles: np.ndarray, tiers: np.ndarray, threshold: Fraction, n_orderings: int
) -> dict:
    # Tier 0 shingles sort first in every ordering; they count towards the prefix but never match.
    prefix_length = (
        int(np.count_nonzero(tiers)) - math.ceil(threshold * len(shingles)) + 1
    )
    if prefix_length < 1 or not len(shingles):
        return {"size": len(shingles)}
    shared = shingles[tiers > 0]
    shifted_tiers = tiers[tiers > 0].astype(np.uint64) << (np.uint64(64) - TIER_BITS)
    sort_keys = (
        shifted_tiers | mix64(shared, seed) >> TIER_BITS for seed in range(n_orderings)
    )
    flips = np.bincount(
        shared.view(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS
    )
    return {
        "size": len(shingles),
        "digest": hashlib.sha256(shingles).digest(),
        "commonness": float(tiers.mean()),
        "shared": shared.view(np.int64),
        "n_shared": len(shared),
        "parity": np.packbits(flips % 2).view(np.int64),
        "prefixes": [
            shared.view(np.int64)[keys.argsort(kind="stable")[:prefix_length]]
            for keys in sort_keys
        ],
    }
