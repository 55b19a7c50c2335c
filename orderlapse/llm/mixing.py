"""Temperature-based data mixing: compute a token budget per source and sample documents to fill it.

A source with share ``p`` of the tokens gets a weight proportional to ``p ** exponent``. At 1 the
corpus distribution is unchanged; towards 0 weights become uniform and small sources are upsampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from orderlapse.llm.arrays import iter_text_slices
from orderlapse.llm.frames import settle, make_temp_column_names, to_utf8_bytes
from orderlapse.llm.words import count_words
from orderlapse.operators.joins import join_null_safe

MIX_COLUMNS = ("n_tokens", "epoch", "progress")
ROWS_PER_BLOCK = 128
MAX_BLOCKS = 1 << 20
BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixTarget:
    """Constraints that a mix should satisfy.

    ``budget`` is the mix size as a multiple of the corpus token count. ``entropy`` is the minimum
    entropy of the weights, as a fraction of the entropy of uniform weights. ``max_epochs`` caps the
    number of passes over a source and takes precedence if it conflicts with ``entropy``.
    """

    budget: float = 1.0
    entropy: float | None = None
    max_epochs: float | None = None

    def __post_init__(self) -> None:
        if self.entropy is None and self.max_epochs is None:
            raise ValueError("give a target entropy, a limit on epochs, or both")
        if self.entropy is not None and not 0 <= self.entropy <= 1:
            raise ValueError("entropy must be between 0 and 1")
        if (
            not 0
            < self.budget
            <= (math.inf if self.max_epochs is None else self.max_epochs)
        ):
            raise ValueError("budget must be positive, and no more than max_epochs")


@dataclass(frozen=True)
class MixResult:
    """The output of :func:`mix_sources`.

    ``weights`` has one row per source: source, tokens, weight, budget (in tokens) and epochs.
    ``rows`` has one row per occurrence of a document in the mix.
    """

    exponent: float
    weights: DataFrame
    rows: DataFrame


def mix_sources(
    documents: DataFrame, target: MixTarget, tokens: Column | None = None, seed: int = 0
) -> MixResult:
    """Resample ``documents`` (doc_id, text, source) to satisfy ``target``.

    Uses the largest exponent that reaches the target entropy, increased if necessary until no
    source exceeds the epoch limit. Each source is hashed into blocks, which are reordered every
    epoch. Documents are selected in that order while their midpoint falls within the source's
    budget. The budget is therefore met to within half a document, and the occurrence counts of any
    two documents from one source differ by at most one.

    Rows keep their columns and gain ``n_tokens``, ``epoch`` (zero-based) and ``progress`` (0 to 1),
    replacing any columns with those names. When sorted by ``progress``, every contiguous range of
    the mix has the target weights. ``tokens`` defaults to the word count. Each document counts as
    at least one token, so null and empty texts are included, and long documents are never split.
    A null source is treated as its own source, doc_id may be null, and duplicate rows are separate,
    interchangeable documents. The exponent is 1 for empty input or equally sized sources.
    """
    token_count = _word_count(to_utf8_bytes("text")) if tokens is None else tokens
    with_tokens = documents.withColumn(
        "n_tokens", greatest(token_count.cast("long"), lit(1))
    )
    n_blocks = min(documents.count() // ROWS_PER_BLOCK + 1, MAX_BLOCKS)
    doc_hash = xxhash64("doc_id", "text", lit(seed))
    block_id = pmod(doc_hash, lit(n_blocks))
    blocks = settle(
        with_tokens.groupBy("source", block_id.alias("block")).agg(
            F.sum("n_tokens").alias("size")
        )
    )
    exponent, weights = _compute_source_weights(
        blocks.groupBy("source").agg(F.sum("size").alias("tokens")), target
    )

    # The window is partitioned by the join key, so the texts are shuffled only once.
    hash_col, key_col, offset_col, schedule_col = make_temp_column_names(
        with_tokens, "draw", "block", "before", "plan"
    )
    with_offsets = with_tokens.withColumns(
        {hash_col: doc_hash, key_col: struct("source", block_id.alias("block"))}
    ).withColumn(
        offset_col,
        _exclusive_cumsum("n_tokens", Window.partitionBy(key_col).orderBy(hash_col)),
    )
    block_epochs = _schedule_block_epochs(blocks, weights, seed).select(
        struct("source", "block").alias(key_col),
        struct("epoch", "start", "budget").alias(schedule_col),
    )
    schedule = col(schedule_col)
    midpoint = schedule["start"] + col(offset_col) + col("n_tokens") / 2
    sampled = (
        with_offsets.join(block_epochs.hint("shuffle_hash"), key_col)
        .filter(midpoint < schedule["budget"])
        .withColumns(
            {"epoch": schedule["epoch"], "progress": midpoint / schedule["budget"]}
        )
    )
    return MixResult(
        exponent, weights, sampled.drop(hash_col, key_col, offset_col, schedule_col)
    )


def solve_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Solve for the exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each."""
    shares = sizes / (sizes @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy < target.entropy * math.log(source_counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            target.budget * (compute_weights(exponent) / shares).max()
            <= target.max_epochs
        )

    return max(
        0.0 if target.entropy is None else _bisect(is_below_target_entropy),
        0.0 if target.max_epochs is None else _bisect(is_within_epoch_limit),
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the point in [0, 1] where a monotonic ``predicate`` becomes true, or 1 if none."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _compute_source_weights(
    totals: DataFrame, target: MixTarget
) -> tuple[float, DataFrame]:
    # Safe to collect for any number of sources: T tokens allow fewer than sqrt(2 T) distinct sizes.
    histogram = sorted(totals.groupBy("tokens").count().collect())
    sizes, source_counts = np.array(histogram or [(1, 1)], float).T
    exponent = solve_exponent(sizes, source_counts, target) if len(sizes) > 1 else 1.0
    weight = F.pow("tokens", lit(exponent)) / float(sizes**exponent @ source_counts)
    budget = F.round(weight * float(target.budget * (sizes @ source_counts))).cast(
        "long"
    )
    columns = {"weight": weight, "budget": budget, "epochs": budget / col("tokens")}
    return exponent, totals.withColumns(columns)


def _schedule_block_epochs(
    blocks: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Return each (block, epoch) that starts within its source's budget, with its token offset."""
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64("source", "epoch", "block", lit(seed)), "block"
    )
    return (
        join_null_safe(blocks, weights.hint("rebalance"), ["source"])
        .withColumn("epoch", explode(sequence(lit(0), floor("epochs").cast("int"))))
        .withColumn(
            "start",
            col("epoch") * col("tokens") + _exclusive_cumsum("size", epoch_window),
        )
        .filter(col("start") < col("budget"))
    )


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _word_count(text: Column) -> Column:
    @arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        counts = [
            count_words(texts[batch_slice].to_pylist())
            for batch_slice in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(counts))

    return word_count(text)
