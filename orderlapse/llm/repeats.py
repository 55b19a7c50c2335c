"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWT).

An index of the whole corpus does not fit in one task, so the corpus is partitioned by content.
Anchors route text to groups of bounded size so that identical windows always land in the same
group. Text whose anchor occurs only once cannot be a duplicate and is skipped. Each group's chunks
are transformed in small shards, which are then merged to find suffixes with a long common prefix.
Hashes are only used for routing: duplicates are detected by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from orderlapse.llm.anchors import (
    MAX_WINDOW,
    CHUNK_BYTES,
    WindowExtent,
    compute_anchor_runs,
    find_window_ends,
)
from orderlapse.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    iter_slices_by_size,
)
from orderlapse.llm.bwt import SHARD_SYMBOLS, MergedShards, BwtShard, transform
from orderlapse.llm.frames import (
    integer_divide,
    settle,
    get_shuffle_partitions,
    make_temp_column_names,
    to_utf8_bytes,
)
from orderlapse.sources.scratch import passing_steps

GROUP_BYTES = 1 << 19
TASKS_PER_GROUP = 4
# Percentage by which the anchor is shorter than the window in each pass.
ANCHOR_SLACKS = (50, 4, 0, 0)
SPANS_TYPE = "array<struct<start:bigint,stop:bigint>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 400,
    group_bytes: int = GROUP_BYTES,
    report_words: int | None = None,
) -> DataFrame:
    """Remove duplicate substrings from each text in ``documents`` (doc_id, text).

    A byte is removed if it is part of a substring of ``length`` UTF-8 bytes that also occurs at
    another position, in the same or any other document. All occurrences are removed. ``removed``
    lists the maximal spans of such bytes as zero-based (start, stop) offsets. ``kept`` holds the
    remaining text, as binary because a span boundary may split a character. Existing columns with
    these names are overwritten; all other columns and all rows are preserved.

    If ``report_words`` is set, an extra span column, ``repeated``, also reports duplicates too
    short to remove. It covers the removed bytes plus every shorter duplicate substring that ends
    at the first byte of its ``report_words``-th word. Words are split on ASCII whitespace.

    Null text is treated as empty, and text is never truncated. Duplicate rows count as copies of
    each other, doc_id may be null or non-unique, and empty input returns no rows. ``group_bytes``
    is the approximate amount of text per merge and does not affect the result.
    """
    if not 1 <= length <= MAX_WINDOW:
        raise ValueError(f"length must be between 1 and {MAX_WINDOW}")
    if report_words is not None and report_words < 1:
        raise ValueError("report_words must be at least 1")
    windows = {"removed": WindowExtent(length)}
    if report_words:
        windows["repeated"] = WindowExtent(length, report_words)
    doc_key = struct("doc_id", xxhash64("text").alias("hash"))
    data = to_utf8_bytes("text")
    texts = documents.select(
        doc_key.alias("id"), data.alias("data"), F.length(data).alias("n_starts")
    )
    key_col, spans_col = make_temp_column_names(documents, "id", "spans")
    span = struct("start", "stop")
    sorted_spans = [
        sort_array(collect_list(when(col("kind") == kind, span))).alias(kind)
        for kind in windows
    ]
    with passing_steps():
        ranges = _find_duplicate_windows(texts, windows, ANCHOR_SLACKS, group_bytes)
        if report_words:
            kinds = array_distinct(array("kind", lit("repeated")))
            ranges = ranges.withColumn("kind", explode(kinds))
        ranges_by_doc = _merge_ranges(ranges, ["id", "kind"]).groupBy(
            col("id").alias(key_col)
        )
        spans = settle(ranges_by_doc.agg(struct(*sorted_spans).alias(spans_col)))
    span_arrays = {
        kind: coalesce(col(spans_col)[kind], array().cast(SPANS_TYPE))
        for kind in windows
    }
    return (
        documents.withColumn(key_col, doc_key)
        .join(spans.hint("shuffle_hash"), key_col, "left")
        .withColumns(span_arrays)
        .withColumn("kept", _remove_spans(data, col("removed")))
        .drop(key_col, spans_col)
    )


def _find_duplicate_windows(
    texts: DataFrame,
    windows: dict[str, WindowExtent],
    slacks: Sequence[int],
    group_bytes: int,
) -> DataFrame:
    """Return duplicate window ranges (id, kind, start, stop) in ``texts`` (id, data, n_starts).

    ``windows`` maps each kind to its extent. All extents have the same size, and the last is a
    prefix of the others, so its anchors are valid for all of them.

    An anchor is hot if its text exceeds the group size. Its chunks are deduplicated and processed
    in a recursive pass per kind, using a longer, more selective anchor. Once the anchor spans the
    whole window, its chunks are identical and no hot anchors remain.
    """
    *longer_windows, window = windows.values()
    length = window.size
    anchor = window.shortened(slacks[0])
    runs = compute_anchor_runs(texts, window, anchor)
    runs = settle(
        runs.withColumn("reach", lit(None).cast("long")) if longer_windows else runs
    )
    routed = settle(
        _route_anchor_runs(runs, length, group_bytes, may_defer=len(slacks) > 1)
    )
    is_hot = col("route").isNull()
    routed_bytes, n_hot = routed.agg(
        F.sum(when(~is_hot, col("bytes"))), count_if(is_hot)
    ).first()

    n_groups = math.ceil((routed_bytes or 1) / group_bytes)
    grouped = routed.filter(~is_hot).withColumns(
        {
            "group": pmod("route", lit(n_groups)),
            "stretch": integer_divide(col("start"), CHUNK_BYTES),
        }
    )
    # Only periodic text has runs longer than this. Splitting them yields few distinct chunks.
    deferred = _split_ranges(routed.filter(is_hot), length - anchor.size + 1)
    chunk_ranges = _merge_ranges(
        grouped, ["id", "group", "stretch"], gap=length
    ).unionByName(deferred, allowMissingColumns=True)
    chunk = _slice_bytes(
        col("data"), col("start"), least(col("stop") + length - 1, "reach")
    )
    # Chunks overlap, so a short window inside the overlap must be counted in only one of them.
    n_starts = col("stop") - col("start")
    chunks = settle(
        texts.join(chunk_ranges.hint("shuffle_hash"), "id").select(
            "id", "start", "group", chunk.alias("data"), n_starts.alias("n_starts")
        )
    )
    shards = _build_bwt_shards(chunks.filter(col("group").isNotNull()))
    duplicates = settle(_find_duplicates_in_groups(shards, windows))
    if not n_hot:
        return duplicates

    content_key = struct(unhex(sha2("data", 256)).alias("hash"), "n_starts")
    hot_chunks = chunks.filter(col("group").isNull()).withColumn("piece", content_key)
    capped_chunks = settle(_cap_duplicate_chunks(hot_chunks))
    pass_results = [
        _find_duplicate_windows(capped_chunks, {kind: extent}, slacks[1:], group_bytes)
        for kind, extent in windows.items()
    ]
    relative_ranges = _merge_ranges(
        reduce(DataFrame.unionByName, pass_results), ["id", "kind"]
    )
    hot_duplicates = hot_chunks.select("piece", "id", col("start").alias("shift")).join(
        relative_ranges.withColumnRenamed("id", "piece").hint("rebalance"), "piece"
    )
    shifted_bounds = [
        (col(bound) + col("shift")).alias(bound) for bound in ("start", "stop")
    ]
    return duplicates.unionByName(hot_duplicates.select("id", "kind", *shifted_bounds))


def _route_anchor_runs(
    runs: DataFrame, length: int, group_bytes: int, may_defer: bool
) -> DataFrame:
    """Return runs whose anchor repeats, with the partition key ``route`` (null for hot anchors).

    A low-frequency anchor is routed by one of the text segments that contain it. Anchors in a
    duplicated passage usually pick the same segment, so the passage is shuffled whole instead of
    as many overlapping chunks. ``bytes`` estimates how much the run adds to its group.
    """
    n_windows = col("stop") - col("start")
    anchor_stats = runs.groupBy("key").agg(
        F.sum("occurrences").alias("total"),
        count("*").alias("runs"),
        F.sum(n_windows + length).alias("volume"),
        F.min(xxhash64("id", integer_divide(col("start"), CHUNK_BYTES))).alias("home"),
    )
    is_rare = col("runs") * CHUNK_BYTES <= group_bytes
    is_routable = (col("volume") <= group_bytes) | lit(not may_defer)
    routes = anchor_stats.filter(col("total") > 1).select(
        "key",
        is_rare.alias("few"),
        when(is_rare, col("home")).when(is_routable, col("key")).alias("route"),
    )
    estimated_bytes = n_windows + when(col("few"), length // 4).otherwise(length)
    joined = runs.join(routes.hint("rebalance").hint("shuffle_hash"), "key")
    return joined.select(
        "id", "start", "stop", "reach", "route", estimated_bytes.alias("bytes")
    )


def _cap_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Key chunks by content and keep at most two copies, which is enough to detect duplicates."""
    distinct_chunks = chunks.groupBy(col("piece").alias("id")).agg(
        first("data").alias("data"),
        least(count("*"), lit(2)).cast("int").alias("copies"),
    )
    data = explode(array_repeat("data", "copies"))
    return distinct_chunks.select("id", data.alias("data"), "id.n_starts")


def _build_bwt_shards(chunks: DataFrame) -> DataFrame:
    """Return one row per shard, storing identical chunks once with their ``owners`` (id, start)."""

    def transform_shards(group: pa.Table) -> pa.Table:
        strings = group["data"].to_pylist()
        batches = list(
            iter_slices_by_size([len(string) + 1 for string in strings], SHARD_SYMBOLS)
        )
        offsets = [0, *(batch.stop for batch in batches)]
        owners = pa.ListArray.from_arrays(offsets, group["owners"].combine_chunks())
        shards = pa.Table.from_pylist(
            [transform(strings[batch])._asdict() for batch in batches]
        )
        n_starts = pa.ListArray.from_arrays(offsets, group["n_starts"].combine_chunks())
        shards = shards.append_column("n_starts", n_starts)
        group_ids = group["group"].take(offsets[:-1])
        return shards.append_column("owners", owners).append_column("group", group_ids)

    # Each owners list is bounded by the group size because hot-anchor chunks are excluded upstream.
    distinct_chunks = chunks.groupBy("group", "data", "n_starts").agg(
        collect_list(struct("id", "start")).alias("owners")
    )
    schema = StructType.fromDDL(
        "symbols binary, openings array<long>, lengths array<long>, n_starts array<long>"
    )
    schema.add("owners", ArrayType(distinct_chunks.schema["owners"].dataType)).add(
        "group", "long"
    )
    salt = pmod(xxhash64("data"), lit(TASKS_PER_GROUP))
    return distinct_chunks.groupBy("group", salt).applyInArrow(transform_shards, schema)


def _find_duplicates_in_groups(
    shards: DataFrame, windows: dict[str, WindowExtent]
) -> DataFrame:
    """Return the ranges (id, kind, start, stop) of duplicate windows within each shard group."""
    kinds, extents = zip(*windows.items())

    def merge_shards(group: pa.Table) -> pa.Table:
        bwt_shards = [
            BwtShard(**row) for row in group.select(BwtShard._fields).to_pylist()
        ]
        lengths = np.concatenate([shard.lengths for shard in bwt_shards])
        owners = group["owners"].combine_chunks().flatten()
        n_owners = owners.value_lengths().to_numpy()
        n_starts = group["n_starts"].combine_chunks().flatten().to_numpy()

        merged = MergedShards(bwt_shards, extents[0].size)
        offsets = lengths_to_offsets(lengths)
        positions = positions_in_runs(lengths)
        sizes = np.array([*find_window_ends(merged.text(), extents)]) - np.arange(
            len(positions)
        )
        copies = np.repeat(n_owners, lengths) * (
            positions < np.repeat(n_starts, lengths)
        )
        is_duplicate = merged.repeated_starts(sizes, copies)
        is_duplicate &= sizes <= np.repeat(lengths, lengths) - positions
        continues_run = (
            is_duplicate & np.roll(is_duplicate, 1, axis=1) & (positions > 0)
        )
        kind_idx, first_idx = np.nonzero(is_duplicate & ~continues_run)
        _, last_idx = np.nonzero(is_duplicate & ~np.roll(continues_run, -1, axis=1))

        chunk_idx = np.searchsorted(offsets, first_idx, "right") - 1
        ids, shifts = owners.take(chunk_idx).flatten().flatten()
        kind_names = pa.array(kinds).take(np.repeat(kind_idx, n_owners[chunk_idx]))
        starts = (
            np.repeat(positions[first_idx], n_owners[chunk_idx]) + shifts.to_numpy()
        )
        stops = (
            np.repeat(
                positions[last_idx] + sizes[kind_idx, last_idx], n_owners[chunk_idx]
            )
            + shifts.to_numpy()
        )
        return pa.table({"id": ids, "kind": kind_names, "start": starts, "stop": stops})

    id_type = shards.schema["owners"].dataType.elementType.elementType["id"].dataType
    schema = f"id {id_type.simpleString()}, kind string, start long, stop long"
    # Merges are expensive for their input size, so set a partition count to prevent AQE coalescing.
    repartitioned = shards.repartition(get_shuffle_partitions(shards), "group")
    return repartitioned.groupBy("group").applyInArrow(merge_shards, schema)


def _merge_ranges(ranges: DataFrame, keys: Sequence[str], gap: int = 0) -> DataFrame:
    """Merge ranges (start, stop) per key that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("apart", col("start") > prev_max_stop + gap)
        .withColumn("island", count_if("apart").over(window))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("island")
    )


def _split_ranges(ranges: DataFrame, max_size: int) -> DataFrame:
    """Split ranges (id, start, stop, reach) into parts of at most ``max_size`` and deduplicate."""
    starts = explode(sequence("start", col("stop") - 1, lit(max_size).cast("long")))
    parts = ranges.select("id", starts.alias("start"), "stop", "reach")
    return parts.withColumn("stop", least(col("start") + max_size, "stop")).distinct()


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (stop - start).cast("int"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, which must be sorted."""
    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    stops = array_append(spans["start"], F.length(data).cast("long"))

    def extract_gaps(text_bytes: Column) -> Column:
        return zip_with(
            starts, stops, lambda a, b: _slice_bytes(text_bytes, a, b).cast("string")
        )

    # Wrapping the text in a one-element array makes Spark convert it once instead of once per gap.
    return array_join(F.transform(array(data), extract_gaps)[0], "").cast("binary")
