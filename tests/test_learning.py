"""Tests that the models outperform their baselines on held-out data without data leakage."""

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
)
from tests.samples import SHOP_LINES, line, build_line_model
from tillbook.analysis.sql import CUSTOMER_PROFILES
from tillbook.learning import (
    anomalies,
    cancellation_risk,
    demand,
    jobs,
    recommendations,
    repeat_orders,
    segments,
)
from tillbook.learning.evaluation import QUALITY
from tillbook.learning.sql import (
    CANCELLATION_OUTCOMES,
    HELD_OUT_DEMAND,
    INVOICE_TOTALS,
    PURCHASES,
    REPEAT_OUTCOMES,
)
from tillbook.sources.tables import read_history
from tillbook.storage.versions import Version


def check_and_attach_baseline(predictions_df, data_dir, sql):
    """Check the predictions against all but the query's last column, then join that baseline column to them."""
    columns, rows = run_duckdb_query(data_dir, sql)
    assert_same_rows(predictions_df.select(columns[:-1]), [row[:-1] for row in rows])
    return pd.DataFrame(
        collect_rows(predictions_df), columns=predictions_df.columns
    ).merge(pd.DataFrame(rows, columns=columns))


def roc_area(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repeat_order_model_beats_baseline(spark, data_dir, medium_data, tmp_path):
    scored = check_and_attach_baseline(
        jobs.repeat_order_model(spark, data_dir, str(tmp_path)),
        data_dir,
        REPEAT_OUTCOMES,
    )
    assert scored.probability.between(0, 1).all()
    if data_dir == medium_data:
        auc = roc_area(scored.ordered_again, scored.probability)
        assert auc > roc_area(scored.ordered_again, scored.baseline)
        assert (
            (scored.probability - scored.ordered_again) ** 2
        ).mean() < scored.ordered_again.var(ddof=0)
        assert Version(spark, str(tmp_path)).read(
            QUALITY
        ).first().roc_area == pytest.approx(auc, abs=0.001)


@pytest.mark.parametrize("lapsed_share", [0, 0.1])
def test_repeat_order_model_trains_on_short_history(spark, lapsed_share):
    rng = np.random.default_rng(1)
    start = datetime(2024, 1, 1)
    lines = []
    for customer in range(1000):
        active_days = rng.integers(10, 70) if rng.random() < lapsed_share else 171
        order_days = np.flatnonzero(
            rng.random(active_days) < (0.1 if lapsed_share else rng.gamma(1.2, 0.03))
        )
        lines += [
            line(customer=str(customer), at=start + timedelta(int(day)))
            for day in order_days
        ]
    metrics = repeat_orders.repeat_order_model(
        build_line_model(spark, lines)
    ).quality.first()
    assert metrics.squared_error < metrics.constant_squared_error
    assert metrics.roc_area > metrics.baseline_roc_area - 0.03
    assert metrics.method.endswith("of 27 days")


@pytest.mark.parametrize("months", [4, 9, 24])
def test_constant_demand_is_forecast_exactly(spark, months):
    timestamps = [
        datetime(2023 + month // 12, month % 12 + 1, 9) for month in range(months)
    ]
    lines = [
        line(code=code, quantity=10, at=timestamp)
        for code in "ABCDE"
        for timestamp in timestamps
    ]
    metrics = demand.product_demand_forecast(
        build_line_model(spark, lines)
    ).quality.first()
    assert (metrics.method, metrics.actual_units, metrics.absolute_error) == (
        "last month",
        150,
        0,
    )


def test_cancellation_risk_model_beats_baseline(spark, data_dir, medium_data):
    scored = check_and_attach_baseline(
        jobs.cancellation_risk_model(spark, data_dir), data_dir, CANCELLATION_OUTCOMES
    )
    assert scored.probability.between(0, 1).all()
    if data_dir == medium_data:
        baseline_auc = roc_area(scored.cancelled_later, scored.baseline)
        assert (
            roc_area(scored.cancelled_later, scored.probability) > baseline_auc + 0.05
        )


def test_30_day_cancellation_window_excludes_start_and_includes_end(spark):
    """Use orders on 30 consecutive days to test both window bounds on either side of a time bucket boundary."""
    epsilon = timedelta(microseconds=1)
    labels_by_delay = {
        -epsilon: False,
        timedelta(): False,
        epsilon: True,
        timedelta(30): True,
        timedelta(30) + epsilon: False,
    }
    lines = [line("closing", customer=None, at="2024-04-15")]
    expected = []
    for day in range(30):
        ordered_at = datetime(2024, 1, 1) + timedelta(day)
        for delay, label in labels_by_delay.items():
            customer = f"{day} {delay}"
            lines += [
                line("1", customer=customer, at=ordered_at),
                line("C1", customer=customer, at=ordered_at + delay),
            ]
            expected.append((customer, label))
    predictions_df = cancellation_risk.cancellation_risk_model(
        build_line_model(spark, lines)
    ).predictions
    assert_same_rows(predictions_df.select("customer_id", "cancelled_later"), expected)


def test_demand_forecast_beats_baseline(spark, data_dir, medium_data):
    scored = check_and_attach_baseline(
        jobs.product_demand_forecast(spark, data_dir), data_dir, HELD_OUT_DEMAND
    )
    assert scored.forecast_units.between(0, np.inf, inclusive="left").all()
    if data_dir == medium_data:
        errors = (
            scored[["forecast_units", "baseline"]]
            .sub(scored.actual_units, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_units < 0.9 * errors.baseline


def test_recommendations_beat_popularity_baseline(
    spark, data_dir, medium_data, tmp_path
):
    purchases = run_duckdb_query(data_dir, PURCHASES)[1]
    train_purchases = {
        (customer, code) for customer, code, held_out in purchases if not held_out
    }
    held_out_purchases = {
        (customer, code) for customer, code, held_out in purchases if held_out
    }
    buyer_counts = {code: 0 for _, code in train_purchases}
    for customer, code in train_purchases:
        buyer_counts[code] += customer is not None
    codes_by_popularity = sorted(
        buyer_counts, key=lambda code: (-buyer_counts[code], code)
    )

    recommended_codes = {}
    for row in sorted(
        jobs.product_recommendations(spark, data_dir, str(tmp_path)).collect()
    ):
        recommended_codes.setdefault(row.customer_id, []).append(row.stock_code)
        assert row.sort_position == len(recommended_codes[row.customer_id])
        assert row.bought_later == (
            (row.customer_id, row.stock_code) in held_out_purchases
        )
    assert set(recommended_codes) == {customer for customer, _ in train_purchases} - {
        None
    }

    hits = baseline_hits = 0
    for customer, codes in recommended_codes.items():
        candidates = [
            code
            for code in codes_by_popularity
            if (customer, code) not in train_purchases
        ]
        assert (
            len(set(codes) & set(candidates)) == len(codes) == min(10, len(candidates))
        )
        hits += sum((customer, code) in held_out_purchases for code in codes)
        baseline_hits += sum(
            (customer, code) in held_out_purchases for code in candidates[:10]
        )
    if data_dir == medium_data:
        metrics = Version(spark, str(tmp_path)).read(QUALITY).first()
        assert hits > 1.3 * baseline_hits
        assert (metrics.hits, metrics.baseline_hit_rate) == (
            hits,
            pytest.approx(baseline_hits / metrics.offers),
        )


@pytest.mark.parametrize(
    ("model", "truth", "hidden_days"),
    [
        (repeat_orders.repeat_order_model, "ordered_again", 90),
        (recommendations.product_recommendations, "bought_later", 90),
        (demand.product_demand_forecast, "actual_units", 92),
        (cancellation_risk.cancellation_risk_model, "cancelled_later", 75),
    ],
)
def test_held_out_data_does_not_leak_into_predictions(
    spark, small_data, model, truth, hidden_days
):
    lines_df = read_history(spark, small_data)
    (last_day,) = lines_df.agg(F.max("transaction_date")).first()
    sentinel_df = build_line_model(
        spark, [line("note", quantity=0, at=last_day.isoformat())]
    )
    truncated_df = lines_df.where(
        F.col("transaction_date") <= last_day - timedelta(hidden_days)
    ).union(sentinel_df)
    full_preds, truncated_preds = (
        model(df).predictions.drop(truth).toPandas().round(6)
        for df in (lines_df, truncated_df)
    )
    assert len(truncated_preds.merge(full_preds)) == len(truncated_preds) > 0


def best_kmeans_inertia(points, n_init=40):
    """Return the lowest inertia found by plain k-means (k=5) over `n_init` random initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def test_segments_are_comparable_to_reference_kmeans(spark, data_dir, medium_data):
    customers_df = jobs.customer_segments(spark, data_dir)
    assert_matches_sql(customers_df.drop("segment"), CUSTOMER_PROFILES, data_dir)
    if data_dir == medium_data:
        customers_pdf = customers_df.toPandas()
        points = np.log1p(
            customers_pdf[list(segments.RFM_FEATURES)].astype(float).clip(lower=0)
        ).to_numpy()
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(customers_pdf.segment) == set(range(5))
        centroids = np.array(
            [
                points[customers_pdf.segment == segment].mean(axis=0)
                for segment in range(5)
            ]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
        assert distances[
            np.arange(len(customers_pdf)), customers_pdf.segment
        ].sum() <= 1.15 * best_kmeans_inertia(points)


@pytest.mark.parametrize(
    "prices", [["1", "1.001", "1.002", "1.003", "90000"], ["1"], ["1", "2"]]
)
def test_up_to_five_distinct_profiles_get_separate_segments(spark, prices):
    lines = [
        line(price=price, customer=f"{price}-{i}") for price in prices for i in range(8)
    ]
    assert segments.customer_segments(build_line_model(spark, lines)).select(
        "segment"
    ).distinct().count() == len(prices)


def test_injected_anomalies_rank_first(spark):
    # Synthetic normal transactions with three injected anomalies.
    normal_lines = [
        line(f"{i}", code, 1 + i % 6, Decimal(price) + i % 3, customer=f"C{i % 5}")
        for i in range(60)
        for code, price in (("A", 20), ("B", 35))
    ]
    anomalous_lines = [
        line("price", "A", 1, "0.2"),
        line("quantity", "B", 20_000, "35", customer=None),
        line("amount", "new", 1, "900000"),
    ]
    lines_df = build_line_model(spark, normal_lines + anomalous_lines + SHOP_LINES[4:5])
    scores = (
        anomalies.unusual_invoice_scores(lines_df).orderBy("sort_position").collect()
    )
    assert [row.sort_position for row in scores] == list(range(1, 65))
    expected_reasons = {
        "price": "price_for_product",
        "quantity": "quantity_for_product",
        "amount": "amount_for_customer",
    }
    assert {row.invoice: row.main_reason for row in scores[:3]} == expected_reasons


def test_every_invoice_gets_a_finite_score(spark, data_dir):
    scores_df = jobs.unusual_invoice_scores(spark, data_dir)
    expected_totals = run_duckdb_query(data_dir, INVOICE_TOTALS)[1]
    finite_df = scores_df.where("score BETWEEN 0 AND 1000")
    assert_same_rows(
        finite_df.select("invoice", "row_count", "net_recorded_value"), expected_totals
    )


@pytest.mark.parametrize("large", [False, True])
def test_recommendations_checkpoint_only_top_candidates_per_customer(
    spark, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("as_if_large")
    checkpointed_dfs = []
    original_checkpoint = recommendations.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(recommendations, "checkpoint", checkpoint_spy)
    codes = [f"P{i:02}" for i in range(60)]
    basket_lines = [
        line(f"B{i}", code, customer=None) for i in range(30) for code in codes
    ]
    single_item_lines = [line(f"S{code}", code, customer=code) for code in codes]
    held_out_line = line("later", "P01", at="2024-09-01", customer="P00")
    result = recommendations.product_recommendations(
        build_line_model(spark, [*basket_lines, *single_item_lines, held_out_line])
    )
    expected = [
        (purchased_code, position, code, (purchased_code, code) == ("P00", "P01"))
        for purchased_code in codes
        for position, code in enumerate(
            [code for code in codes if code != purchased_code][:10], start=1
        )
    ]
    assert_same_rows(result.predictions, expected)
    assert_same_rows(result.quality, [(600, 1, 1 / 600, 1 / 600)])
    assert max(df.count() for df in checkpointed_dfs) <= 2 * len(expected)
