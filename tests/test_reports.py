"""Test the models and reports against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows, executed_plan, collect_rows
from tests.samples import (
    JANUARY,
    SHOP_LINES,
    SHOP_REPORTS,
    line,
    build_line_model,
    create_lines_df,
)
from tillbook.plans import jobs, models, reports


@pytest.fixture
def report(spark):
    return lambda name, *lines: reports.run_report(
        create_lines_df(spark, lines), name
    ).collect()


@pytest.mark.parametrize("name", SHOP_REPORTS)
def test_single_report_matches_expected_rows(spark, name):
    assert (
        collect_rows(reports.run_report(create_lines_df(spark, SHOP_LINES), name))
        == SHOP_REPORTS[name]
    )


def test_all_reports_are_independent_of_input_order(spark):
    report_dfs = reports.run_all_reports(
        create_lines_df(spark, reversed(SHOP_LINES)).repartition(5)
    )
    assert [(name, collect_rows(df)) for name, df in report_dfs.items()] == list(
        SHOP_REPORTS.items()
    )


def test_amounts_are_decimal_and_counts_are_bigint(spark):
    dtypes = {
        dtype
        for df in reports.run_all_reports(create_lines_df(spark, SHOP_LINES)).values()
        for _, dtype in df.dtypes
    }
    assert dtypes == {
        "decimal(38,3)",
        "bigint",
        "double",
        "string",
        "date",
        "timestamp_ntz",
    }


def test_unknown_report_error_lists_valid_names(report):
    with pytest.raises(KeyError, match="weekly.*kpi_summary.*data_quality_summary"):
        report("weekly")


def test_row_class_depends_on_cancellation_flag_and_signs(spark):
    lines = [
        line("C1", quantity=3),
        line("C2", is_cancelled=False),
        line("3", line_amount=Decimal(-1)),
        line("4", quantity=-1, price="-2"),
        line("5", price="0"),
    ]
    row_classes = [row.row_class for row in build_line_model(spark, lines).collect()]
    assert row_classes == [
        "cancellation",
        "sale",
        "sale",
        "other_adjustment",
        "other_adjustment",
    ]


def test_preserves_timestamp_in_daylight_saving_gap(spark):
    (row,) = build_line_model(spark, [line(at="2020-03-08 02:30")]).collect()
    assert (row.invoice_timestamp, row.transaction_date) == (
        datetime(2020, 3, 8, 2, 30),
        date(2020, 3, 8),
    )


def test_cancellation_value_is_absolute_in_sales_reports_and_signed_in_quality_summary(
    report,
):
    lines = [line("C1", quantity=-1), line("C2", price="4")]
    for name in ("monthly_sales", "product_performance", "country_performance"):
        assert report(name, *lines)[0].cancellation_value == 14
    assert report("data_quality_summary", *lines)[0].cancellation_value == -6


def test_average_order_value_is_null_for_country_without_orders(report):
    (country_row,) = report("country_performance", line("C1", quantity=-1))
    assert (country_row.gross_sales, country_row.average_order_value) == (0, None)


def test_average_order_value_is_rounded_as_double(report):
    assert (
        report("kpi_summary", line("1", price="1"), line("2", price="0.001"))[
            0
        ].average_order_value
        == 0.5
    )


@pytest.mark.parametrize(
    ("dated", "shown"),
    [
        ([(1, "old"), (2, "new"), (3, None)], "new"),
        ([(1, "z"), (2, "y"), (2, "x")], "y"),
        ([(1, "old"), (2, "")], ""),
        ([(1, None)], "(missing description)"),
    ],
)
def test_uses_latest_non_null_description(report, dated, shown):
    lines = [
        line(at=f"2024-01-0{day}", description=description)
        for day, description in dated
    ]
    assert report("product_performance", *lines)[0].description == shown


def test_orders_are_numbered_per_customer_with_lexicographic_invoice_tiebreak(spark):
    lines = [line("9"), line("10"), line("10", customer="")]
    orders = models.customer_orders(build_line_model(spark, lines))
    actual = orders.select(
        "customer_id", "invoice", "customer_order_number", "customer_order_type"
    )
    assert_same_rows(
        actual, [("C1", "10", 1, "new"), ("C1", "9", 2, "repeat"), ("", "10", 1, "new")]
    )


def test_invoice_spanning_months_is_one_customer_order_in_first_month(report):
    lines = [line(at="2011-01-31 23:59"), line(at="2011-02-01 00:01")]
    assert [row.completed_orders for row in report("monthly_sales", *lines)] == [1, 1]
    assert [tuple(row) for row in report("customer_monthly", *lines)] == [
        (JANUARY, 1, 1, 1, 0, 20, 0)
    ]


def test_duplicate_batch_doubles_sums_but_not_distinct_counts(report):
    (kpi,) = report("kpi_summary", *SHOP_LINES, *SHOP_LINES)
    assert (
        kpi.curated_rows,
        kpi.gross_sales,
        kpi.completed_orders,
        kpi.known_customers,
    ) == (18, 150, 5, 3)


def test_views_reflect_latest_input(spark):
    views = ("curated_transactions", "analytics_transactions", "customer_orders")
    count_query = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {view})" for view in views
    )
    assert collect_rows(
        models.query_models(create_lines_df(spark, SHOP_LINES), count_query)
    ) == [(9, 9, 4)]
    assert collect_rows(
        models.query_models(create_lines_df(spark, SHOP_LINES[:2]), count_query)
    ) == [(2, 2, 1)]


def test_views_are_lazy_and_split_skewed_customer_across_partitions(
    spark, configure, as_if_large, small_data
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=0)
    result = jobs.adhoc_sql_on_models(
        spark, small_data, "SELECT * FROM customer_orders WHERE customer_id = '7040'"
    )
    assert max(get_job_ids(), default=0) == last_job_id
    assert "EqualTo(customer_id,7040)" in executed_plan(result)
    assert (
        result.selectExpr("spark_partition_id() AS task", "*").toPandas().task.nunique()
        > 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure, small_data):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(jobs.customer_monthly(spark, small_data))
    assert "EqualTo(is_cancelled,true)" in plan and "IsNotNull(customer_id)" in plan
    assert "description" not in plan


def test_top_products_avoids_distinct_counts_and_global_sort(spark, small_data):
    plan = executed_plan(jobs.top_products(spark, small_data))
    assert "TakeOrderedAndProject" in plan and plan.count("FileScan") == 1
