"""Model tests: holdout accuracy, target leakage, and detection of injected patterns."""

import random
import shutil
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from orderlapse.functions.clock import timestamp_ntz_literal
from orderlapse.models import anomalies, forecast, peers, risk, shifts
from orderlapse.operators.classify import cancelled_lines
from orderlapse.plans import PINNED_PARAMS, predictions
from orderlapse.plans.sql import statement
from orderlapse.reasons import UPFRONT
from orderlapse.sources.tables import Sources
from tests.compare import assert_matches_sql, assert_same_frames, fetch_sql_rows, values
from tests.rows import header, item, uncollected, write_tables

TRAINING_CUTOFF = date(2022, 4, 1)


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize(
    ("query", "cases", "data", "least_area", "largest_bias"),
    [
        (predictions.order_cancellation_risk, "scored_orders", "awkward_folder", 0, 1),
        (
            predictions.order_cancellation_risk,
            "scored_orders",
            "sample_folder",
            0.54,
            0.1,
        ),
        (
            predictions.order_cancellation_risk,
            "scored_orders",
            "large_folder",
            0.58,
            0.1,
        ),
        (predictions.not_collected_risk, "scored_shipments", "awkward_folder", 0, 1),
        (
            predictions.not_collected_risk,
            "scored_shipments",
            "sample_folder",
            0.56,
            0.06,
        ),
        (
            predictions.not_collected_risk,
            "scored_shipments",
            "large_folder",
            0.66,
            0.06,
        ),
    ],
)
def test_risk_auc_and_bias_on_holdout_set(
    spark, request, query, cases, data, least_area, largest_bias
):
    folder = request.getfixturevalue(data)
    scored_df = query(spark, folder)
    assert_matches_sql(scored_df.drop("risk"), folder, statement(cases))
    scored_pdf = scored_df.toPandas()
    labels = scored_pdf[scored_df.columns[2]]
    assert scored_pdf.risk.between(0, 1).all()
    assert area_under_curve(scored_pdf.risk, labels) >= least_area
    assert abs(scored_pdf.risk.mean() - labels.mean()) <= largest_bias


@pytest.mark.parametrize("model", [risk.cancellation_risk, risk.non_collection_risk])
def test_risk_scores_have_no_target_leakage(spark, sample_folder, model):
    items = Sources.in_folder(spark, sample_folder).items
    scored_df = model(items, TRAINING_CUTOFF, PINNED_PARAMS)
    key = scored_df.columns[0]
    masked_df = items.join(scored_df, key, "left_semi").withColumns(
        {"do_cancelled": lit(None).cast("timestamp_ntz"), "ship_status": lit("Shipped")}
    )
    rescored_df = model(
        items.join(scored_df, key, "left_anti").union(masked_df),
        TRAINING_CUTOFF,
        PINNED_PARAMS,
    )
    assert_same_frames(rescored_df.select(key, "risk"), scored_df.select(key, "risk"))


@pytest.mark.parametrize("model", [risk.cancellation_risk, risk.non_collection_risk])
@pytest.mark.parametrize(
    "history",
    [
        [],
        [uncollected()],
        [uncollected(), uncollected(do_cancelled=None)],
        [uncollected(unit_price=500), uncollected(do_cancelled=None)],
    ],
    ids=["none", "one outcome", "one basket", "separable"],
)
def test_risk_models_handle_sparse_history_and_unknown_values(
    make_sources, model, history
):
    holdout_dates = {"order_date": "2022-05-01", "do_created": "2022-05-01"}
    rows = [
        *history,
        uncollected(**holdout_dates, str_id="new", unit_price=None, quantity=None),
    ]
    [score] = values(
        model(
            make_sources(store_order_items=rows).items, TRAINING_CUTOFF, PINNED_PARAMS
        ),
        "risk",
    )
    assert 0 <= score <= 1


@pytest.mark.parametrize("data", ["sample_folder", "large_folder"])
def test_forecast_outperforms_trailing_mean(spark, request, data):
    forecast_pdf = predictions.daily_cost_forecast(
        spark, request.getfixturevalue(data)
    ).toPandas()
    actual = forecast_pdf.actual_cost.astype(float)
    assert (forecast_pdf.forecast_cost - actual).abs().sum() < (
        forecast_pdf.baseline_cost - actual
    ).abs().sum()


def test_forecast_is_finite_and_non_negative_on_edge_cases(spark, awkward_folder):
    items = Sources.in_folder(spark, awkward_folder).items
    forecast_df = forecast.forecast_costs(
        cancelled_lines(items, PINNED_PARAMS), PINNED_PARAMS
    )
    assert_matches_sql(
        forecast_df.drop("forecast_cost"), awkward_folder, statement("forecast_days")
    )
    assert all(
        0 <= cost < float("inf") for cost in values(forecast_df, "forecast_cost")
    )


def test_forecast_has_no_leakage_from_holdout_period(spark, sample_folder):
    items = Sources.in_folder(spark, sample_folder).items
    training_items = items.where(
        col("do_cancelled") < timestamp_ntz_literal(date(2022, 9, 17))
    )
    full_df, training_only_df = (
        forecast.forecast_costs(cancelled_lines(df, PINNED_PARAMS), PINNED_PARAMS).drop(
            "actual_cost"
        )
        for df in (items, training_items)
    )
    assert_same_frames(training_only_df, full_df)


@pytest.mark.parametrize("data", ["sample_folder", "large_folder", "awkward_folder"])
def test_store_clusters_converge_with_low_inertia(spark, request, data):
    folder = request.getfixturevalue(data)
    clusters_df = predictions.store_profile_clusters(spark, folder)
    assert_matches_sql(
        clusters_df.drop("cluster_id"), folder, statement("store_profiles")
    )
    stores_pdf = clusters_df.toPandas()
    rates = stores_pdf[peers.RATE_FEATURES]
    scaled_rates = ((rates - rates.mean()) / rates.std(ddof=0)).fillna(0)
    centroids = scaled_rates.groupby(stores_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        scaled_rates.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[stores_pdf.index, stores_pdf.cluster_id]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    assert (assigned_distances**2).sum() <= 0.6 * (scaled_rates**2).to_numpy().sum()


def test_clustering_raises_when_not_converged(spark, sample_folder, monkeypatch):
    monkeypatch.setattr(peers, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        predictions.store_profile_clusters(spark, sample_folder)


@pytest.mark.parametrize("stores", [1, 6])
def test_identical_stores_form_one_cluster(make_sources, stores):
    sources = make_sources(store_orders=[header(str_id=str(n)) for n in range(stores)])
    clusters_df = peers.cluster_stores(
        peers.store_profiles(sources.items, sources.headers, PINNED_PARAMS)
    )
    assert values(clusters_df, "cluster_id") == [0] * stores


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_store_day_counts_match_sql_and_model_is_calibrated(spark, request, data):
    folder = request.getfixturevalue(data)
    scored_df = predictions.store_day_anomalies(spark, folder)
    assert_matches_sql(
        scored_df.select(scored_df.columns[:5]), folder, statement("store_days")
    )
    scored_pdf = scored_df.toPandas()
    assert np.isfinite(scored_pdf.score).all()
    assert scored_pdf.expected_rejections.sum() == pytest.approx(
        scored_pdf.rejections.sum(), rel=0.05
    )


def test_flags_outage_but_not_store_baselines_seasonality_or_high_volume(spark):
    rng, rows = random.Random(5), []
    outage_date = date(2021, 3, 10)
    peak_date = date(2021, 5, 5)
    for store, base_rate in (("careful", 0.03), ("average", 0.1), ("careless", 0.2)):
        for day in (date(2021, 1, 1) + timedelta(n) for n in range(365)):
            shipments = 1000 if day == peak_date else 100
            rate = (
                base_rate
                * (2 if day.weekday() == 0 else 1)
                * (1.8 if day.month == 12 else 1)
            )
            rate = 0.2 if (store, day) == ("careful", outage_date) else rate
            rows.append(
                (
                    store,
                    day,
                    shipments,
                    sum(rng.random() < rate for _ in range(shipments)),
                )
            )
    schema = "str_id string, store_date date, shipments bigint, rejections bigint"
    flagged_df = anomalies.flag_anomalies(spark.createDataFrame(rows, schema)).where(
        "is_anomaly"
    )
    assert values(flagged_df, "str_id", "store_date") == [("careful", outage_date)]


def test_flags_small_store_outages_with_few_false_positives(
    spark, large_folder, tmp_path
):
    sql = """
        SELECT str_id FROM {{store_days}} GROUP BY ALL
        ORDER BY abs(sum(shipments) / 838 - 4), str_id LIMIT 3"""
    stores = [store for (store,) in fetch_sql_rows(large_folder, sql)]
    outages = {
        (store, date(2021, 9, 6) + timedelta(day))
        for store, length in zip(stores, (3, 4, 5))
        for day in range(length)
    }
    # Simulate outages by rejecting every shipment assigned to these stores on those days.
    assignments = fetch_sql_rows(
        large_folder, "SELECT shipment_id, str_id, do_created::DATE FROM store_orders"
    )
    affected_shipments = [
        shipment for shipment, store, day in assignments if (store, day) in outages
    ]
    rejection_headers = [
        header(parent_shipment_id=shipment, str_id="9999")
        for shipment in affected_shipments
    ]
    write_tables(tmp_path, store_orders=rejection_headers)
    for table in ("store_orders.parquet", "store_order_items.parquet"):
        shutil.copyfile(Path(large_folder, table), tmp_path / table / "given.parquet")

    scored_df = predictions.store_day_anomalies(spark, str(tmp_path))
    flagged = set(values(scored_df.where("is_anomaly"), "str_id", "store_date"))
    assert flagged >= outages & {row[1:] for row in assignments}
    assert len(flagged - outages) < 0.003 * scored_df.count()


def test_false_positive_rate_is_low_on_random_data(spark):
    rng, rows = np.random.default_rng(1), []
    for store in range(50):
        shipments = 1 + rng.poisson(rng.uniform(0, 4), 800)
        counts = zip(
            shipments.tolist(), rng.binomial(shipments, rng.uniform(0.05, 0.4)).tolist()
        )
        rows += [
            (str(store), TRAINING_CUTOFF + timedelta(day), *pair)
            for day, pair in enumerate(counts)
        ]
    schema = "str_id string, store_date date, shipments bigint, rejections bigint"
    flagged_df = anomalies.flag_anomalies(spark.createDataFrame(rows, schema)).where(
        "is_anomaly"
    )
    assert flagged_df.select("str_id", "score").distinct().count() <= len(rows) / 10_000


def test_detects_sustained_level_shift_and_ignores_spike(make_sources):
    start = datetime(2020, 6, 29, 12)
    counts = [1] * 40 + [3] * 60
    counts[10] = 9
    items = [
        item(do_created=start, do_cancelled=start + timedelta(day))
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    params = PINNED_PARAMS.on(start.date() + timedelta(len(counts)))
    lines = cancelled_lines(make_sources(store_order_items=items * 2).items, params)
    segments_df = shifts.detect_level_shifts(lines, params, segments=2).where(
        col("return_reason") == UPFRONT
    )
    assert values(segments_df, *segments_df.columns[1:]) == [
        (1, date(2020, 6, 29), date(2020, 8, 7), 1.2),
        (2, date(2020, 8, 8), date(2020, 10, 6), 3.0),
    ]


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_segments_cover_all_dates_and_match_mean_daily_orders(spark, request, data):
    folder = request.getfixturevalue(data)
    sql = "SELECT DISTINCT return_reason, cancelled_date, external_order_id FROM {{reported_lines}}"
    order_counts = Counter(row[:2] for row in fetch_sql_rows(folder, sql))
    segments = sorted(predictions.cancellation_level_shifts(spark, folder).collect())
    assert [row.segment_number for row in segments] == [1, 2, 3, 4, 5, 6] * 5

    covered_dates = []
    for reason, _, start_date, end_date, mean in segments:
        days = [
            start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
        ]
        assert len(days) >= 28
        assert mean == pytest.approx(
            sum(order_counts[reason, day] for day in days) / len(days)
        )
        covered_dates += days
    assert covered_dates == [date(2020, 6, 29) + timedelta(n) for n in range(838)] * 5
