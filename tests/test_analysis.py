"""Tests that estimates stay within their error bounds and other analyses match brute-force or hand-computed results."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.by_hand import pagerank
from tests.comparison import assert_same_rows, run_duckdb_query, collect_rows
from tests.samples import FEBRUARY, JANUARY, SHOP_LINES, line, build_line_model
from tillbook.analysis import (
    cancellations,
    customers,
    estimates,
    jobs,
    products,
    sql,
    variance,
)


def exact(data_dir, query):
    return run_duckdb_query(data_dir, query)[1]


def assert_reach_is_close(approx_df, exact_rows, slack):
    assert_same_rows(
        approx_df.select(approx_df.columns[:2]), [row[:2] for row in exact_rows]
    )
    exact_counts = {
        key: (order_count, customer_count)
        for key, _, order_count, customer_count in exact_rows
    }
    for key, _, *approx_counts in approx_df.collect():
        for approx_count, exact_count in zip(
            approx_counts, exact_counts[key], strict=True
        ):
            assert approx_count == (
                pytest.approx(exact_count, rel=0.05, abs=slack)
                if exact_count > 1
                else exact_count
            )


def test_product_reach(spark, data_dir):
    exact_rows = exact(data_dir, sql.PRODUCT_REACH)
    assert_reach_is_close(
        jobs.approx_product_reach(spark, data_dir), exact_rows, slack=2
    )


def test_reach_rollup(spark, data_dir):
    exact_rows = exact(data_dir, sql.PERIOD_REACH)
    assert_reach_is_close(
        jobs.approx_customer_reach_rollup(spark, data_dir), exact_rows, slack=3
    )


def test_order_value_quantiles(spark, data_dir):
    values_by_country = defaultdict(list)
    for country, value in exact(data_dir, sql.ORDER_VALUES):
        values_by_country[country].append(value)
    quantile_rows = jobs.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row.country: row.completed_orders for row in quantile_rows} == {
        key: len(values) for key, values in values_by_country.items()
    }
    for row in quantile_rows:
        order_count = row.completed_orders
        for column, quantile in estimates.ORDER_VALUE_QUANTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(sorted(values_by_country[row.country]), 1)
                if value == row[column]
            ]
            assert (
                min(abs(rank - quantile * order_count) for rank in ranks)
                <= 0.005 * order_count + 1
            )


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("123456789012345.678")
    quantiles_df = estimates.approx_order_value_quantiles(
        build_line_model(spark, [line(price=amount)])
    )
    assert collect_rows(quantiles_df) == [("UK", 1, amount, amount, amount)]


def assert_frequent_products(actual_rows, counts):
    line_count = counts.total()
    assert {code for code, count in counts.items() if count >= 0.002 * line_count} <= {
        row.stock_code for row in actual_rows
    }
    for code, approx_count, total in actual_rows:
        assert total == line_count and counts[code] >= 0.001 * line_count
        assert abs(approx_count - counts[code]) <= 0.0005 * line_count + 1


def test_frequent_products(spark, data_dir):
    counts = Counter(dict(exact(data_dir, sql.SALE_ROWS_BY_PRODUCT)))
    assert_frequent_products(
        jobs.approx_frequent_products(spark, data_dir).collect(), counts
    )


def test_frequent_products_when_cardinality_exceeds_sketch_size(spark):
    stock_code_expr = "CAST(CASE WHEN id % 5 = 0 THEN id % 500 WHEN id % 5 = 1 THEN id % 1005 ELSE id + 2000 END AS STRING)"
    sales_df = spark.range(300_000).selectExpr(
        f"{stock_code_expr} AS stock_code",
        "false AS is_cancelled",
        "1 AS quantity",
        "1 AS unit_price",
    )
    counts = Counter(sales_df.toArrow()["stock_code"].to_pylist())
    assert_frequent_products(
        estimates.approx_frequent_products(sales_df).collect(), counts
    )


def test_copurchase_rank(spark, data_dir):
    edges = [pair[:3] for pair in exact(data_dir, sql.PRODUCTS_BOUGHT_TOGETHER)]
    assert_same_rows(jobs.product_copurchase_rank(spark, data_dir), pagerank(edges, 20))


def test_variance_bridge_separates_volume_price_and_assortment_effects(spark):
    january_lines = [
        line("1", "kept", 3, "10", "2011-01-05"),
        line("1", "dropped", 1, "7", "2011-01-05"),
    ]
    february_lines = [
        line("2", "kept", 5, "9", "2011-02-05"),
        line("2", "launched", 2, "4", "2011-02-05"),
    ]
    bridge_df = variance.sales_variance_bridge(
        build_line_model(spark, january_lines + february_lines)
    )
    assert_same_rows(
        bridge_df,
        [(JANUARY, 0, 0, 0, 37, 0, 37, 2), (FEBRUARY, 37, 20, -5, 8, 7, 53, 2)],
    )


def test_variance_bridge_reconciles_exactly_to_gross_sales(spark, data_dir):
    bridge_total_expr = "previous_sales + volume_effect + price_effect + gained_product_sales - lost_product_sales"
    assert (
        jobs.sales_variance_bridge(spark, data_dir)
        .filter(f"NOT ({bridge_total_expr} <=> gross_sales)")
        .isEmpty()
    )


def test_attributes_returns_to_original_sale_month(spark):
    february_returns = [
        line("C2", "B", -1, "5", "2011-02-10", "C1"),
        line("C3", "B", -2, "5", "2011-02-10", "C2"),
    ]
    returns_df = cancellations.returns_by_sale_month(
        build_line_model(spark, SHOP_LINES + february_returns)
    )
    assert_same_rows(
        returns_df, [(JANUARY, 35, 15, 5, 0, 15 / 35), (FEBRUARY, 40, 0, 0, 10, 0.0)]
    )


def test_concentration_with_one_large_and_two_small_customers(spark):
    lines = [
        line(price=price, customer=customer_id, at="2011-01-05")
        for customer_id, price in (("a", "2"), ("b", "6"), ("c", "2"))
    ]
    concentration_df = customers.customer_concentration(
        build_line_model(spark, lines), leaders=2
    )
    assert_same_rows(concentration_df, [(JANUARY, 3, 10, 100 / 44, "b", 0.6, 0.8)])


def test_drops_unchanged_descriptions_before_running_aggregation(spark, monkeypatch):
    input_row_counts = []
    original_with_running = products.with_running

    def spy_with_running(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return original_with_running(df, *args, **kwargs)

    monkeypatch.setattr(products, "with_running", spy_with_running)
    hours = [datetime(2024, 1, 1) + timedelta(hours=offset) for offset in range(2_000)]
    lines = [line(at=hour, description="Cup") for hour in hours]
    lines += [
        line(at=hours[900], description="Mug"),
        line(at=hours[5], description="Bowl"),
        line(description=None),
    ]
    assert_same_rows(
        products.description_history(build_line_model(spark, lines)),
        [
            ("A", 1, "Cup", hours[0], hours[900]),
            ("A", 2, "Mug", *hours[900:902]),
            ("A", 3, "Cup", hours[901], None),
        ],
    )
    assert max(input_row_counts) == 5
