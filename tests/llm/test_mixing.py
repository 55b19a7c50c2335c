"""Tests for source mixing: the exponent solver, source weights and document sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from orderlapse.llm import queries
from orderlapse.llm.mixing import MixTarget, mix_sources, solve_exponent
from tests.compare import values
from tests.llm.corpus import generate_text, read_table_rows

SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([900.0, 90.0, 10.0])
UNIT_WEIGHTS = np.ones(3)


def weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 1500 + ["books"] * 300 + [None] * 60
    return spark.createDataFrame(
        [(n, "w " * (1 + n % 20), s) for n, s in enumerate(sources)], SCHEMA
    )


def test_exponent_meets_target_entropy():
    source_weights = weights(
        solve_exponent(SIZES, UNIT_WEIGHTS, MixTarget(entropy=0.8))
    )
    assert -(source_weights * np.log(source_weights)).sum() == pytest.approx(
        0.8 * math.log(3)
    )
    assert solve_exponent(SIZES, UNIT_WEIGHTS, MixTarget(entropy=0.1)) == 1


def test_max_epochs_takes_precedence_over_target_entropy():
    target = MixTarget(budget=0.5, entropy=1, max_epochs=3)
    assert 500 * weights(solve_exponent(SIZES, UNIT_WEIGHTS, target))[
        2
    ] == pytest.approx(3 * 10)
    assert solve_exponent(
        SIZES, UNIT_WEIGHTS, MixTarget(max_epochs=50)
    ) == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize(
    "settings", [{}, {"entropy": 2}, {"budget": 2, "max_epochs": 1}]
)
def test_rejects_invalid_targets(settings):
    with pytest.raises(ValueError):
        MixTarget(**settings)


def test_source_budgets_are_distributed_evenly_across_documents_and_progress(skewed):
    mix = mix_sources(skewed, MixTarget(max_epochs=3.5))
    rows = mix.rows.collect()
    sources = mix.weights.collect()
    assert sum(source.weight for source in sources) == pytest.approx(1)
    assert max(source.epochs for source in sources) == pytest.approx(3.5, abs=0.01)
    for source in sources:
        source_rows = [row for row in rows if row.source == source.source]
        assert abs(sum(row.n_tokens for row in source_rows) - source.budget) <= 10
        first_half_tokens = sum(
            row.n_tokens for row in source_rows if row.progress < 0.5
        )
        assert abs(first_half_tokens - source.budget / 2) <= 10
        repeat_counts = set(Counter(row.doc_id for row in source_rows).values())
        assert repeat_counts <= {math.floor(source.epochs), math.ceil(source.epochs)}
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)

    sorted_rows = sorted(
        (row for row in rows if row.source is None), key=lambda row: row.progress
    )
    first_epoch, second_epoch = (
        [row.doc_id for row in sorted_rows if row.epoch == n] for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_mix_depends_on_seed_but_not_partitioning(skewed):
    def sample_rows(df, seed):
        mixed_df = mix_sources(
            df, MixTarget(budget=0.3, entropy=0.9), length("text"), seed
        ).rows
        return values(mixed_df, "doc_id", "epoch", "progress")

    assert (
        sample_rows(skewed, 1)
        == sample_rows(skewed.repartition(3), 1)
        != sample_rows(skewed, 2)
    )


def test_mix_includes_all_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "x y", "a"),
        (3, "z", "b"),
        (3, "z", "b"),
    ]
    rows.append((4, generate_text(1, 50_000), "b"))
    colliding_cols = {
        name: lit(name) for name in ("epoch", "n_tokens", "block", "_plan", "budget")
    }
    df = spark.createDataFrame(rows, SCHEMA).withColumns(colliding_cols)
    mixed_df = mix_sources(df, MixTarget(max_epochs=1)).rows
    assert mixed_df.columns == [*df.columns, "progress"]
    assert values(mixed_df, "doc_id", "n_tokens") == [
        (None, 2),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
        (4, 50_000),
    ]
    empty_mix = mix_sources(df.limit(0), MixTarget(entropy=1))
    assert (empty_mix.exponent, empty_mix.weights.count(), empty_mix.rows.count()) == (
        1,
        0,
        0,
    )


def test_source_mix_query_balances_sources_and_preserves_token_count(
    spark, sample_folder
):
    tokens_before = Counter()
    for row in read_table_rows(sample_folder, "documents"):
        tokens_before[row["source"]] += len(row["text"].encode().split())
    mixed_df = queries.source_mix(spark, sample_folder)
    tokens_after = dict(mixed_df.groupBy("source").sum("n_tokens").collect())
    assert sum(tokens_after.values()) == pytest.approx(tokens_before.total(), rel=0.02)
    assert np.std(list(tokens_after.values())) < np.std(list(tokens_before.values()))
