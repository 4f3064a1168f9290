"""Tests that each reconciliation rule passes on valid reports and fails when a metric it checks is altered."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.samples import SHOP_LINES, create_lines_df
from tillbook.errors import IncompleteReportsError, ReconciliationError
from tillbook.plans.reports import run_all_reports
from tillbook.publishing import audit
from tillbook.publishing.row_checks import check_report_rows
from tillbook.session import create_literal_df


@pytest.fixture(scope="module")
def reports(spark):
    computed_reports = run_all_reports(create_lines_df(spark, SHOP_LINES))
    return {
        name: create_literal_df(spark, df.collect(), df.schema)
        for name, df in computed_reports.items()
    }


def replace_report_column(reports, name, column, value):
    return {**reports, name: reports[name].withColumn(column, value)}


def test_valid_reports_pass_reconciliation(reports):
    totals = [9, 57.5, 9, 75, 57.5, 75, 57.5, 75, 57.5, 75, 4]
    expected = [
        (rule_no, total, total, True) for rule_no, total in enumerate(totals, start=1)
    ]
    assert collect_rows(audit.reconcile_reports(reports).drop("rule_name")) == expected


@pytest.mark.parametrize(
    ("name", "column", "broken"),
    [
        ("data_quality_summary", "adjustment_rows", [1]),
        ("data_quality_summary", "cancellation_value", [2]),
        ("kpi_summary", "curated_rows", [3]),
        ("kpi_summary", "gross_sales", [4, 6, 8, 10]),
        ("kpi_summary", "net_recorded_value", [5, 7, 9]),
        ("monthly_sales", "gross_sales", [6]),
        ("monthly_sales", "net_recorded_value", [7]),
        ("country_performance", "gross_sales", [8]),
        ("country_performance", "net_recorded_value", [9]),
        ("product_performance", "gross_sales", [10]),
        ("customer_monthly", "repeat_customer_orders", [11]),
    ],
)
def test_minimal_discrepancy_fails_only_affected_rules(reports, name, column, broken):
    with pytest.raises(ReconciliationError) as exc_info:
        audit.reconcile_reports(
            replace_report_column(reports, name, column, F.expr(f"{column} + 0.001"))
        )
    assert [failure.rule_no for failure in exc_info.value.failures] == broken


def test_reconciliation_error_includes_actual_and_expected_values(reports):
    tampered_reports = replace_report_column(
        reports, "monthly_sales", "gross_sales", F.col("gross_sales") + 1
    )
    with pytest.raises(
        ReconciliationError, match=r"rule 6 .*found 77\.000, expected 75\.000"
    ):
        audit.reconcile_reports(tampered_reports)
    assert collect_rows(audit.find_reconciliation_failures(tampered_reports)) == [
        (6, 77, 75, 2)
    ]


def test_null_in_place_of_zero_fails_reconciliation(reports):
    reports_with_nulls = replace_report_column(
        reports,
        "customer_monthly",
        "repeat_customer_orders",
        F.expr("nullif(repeat_customer_orders, 0)"),
    )
    assert collect_rows(audit.find_reconciliation_failures(reports_with_nulls)) == [
        (11, None, 4, None)
    ]


def test_single_rule_runs_with_only_its_required_reports(reports):
    required_reports = {
        name: reports[name] for name in ("kpi_summary", "country_performance")
    }
    assert collect_rows(
        audit.audit_country_net(required_reports).drop("rule_name")
    ) == [(9, 57.5, 57.5, True)]


def test_invalid_report_set_raises_with_all_failed_preconditions(reports):
    invalid_reports = {
        name: df for name, df in reports.items() if name != "monthly_sales"
    }
    invalid_reports["kpi_summary"] = reports["kpi_summary"].union(
        reports["kpi_summary"]
    )
    invalid_reports["data_quality_summary"] = reports["data_quality_summary"].limit(0)
    assert collect_rows(audit.audit_preconditions(invalid_reports)) == [
        ("kpi_summary", True, 2, False),
        ("monthly_sales", False, None, False),
        ("product_performance", True, 3, True),
        ("country_performance", True, 3, True),
        ("customer_monthly", True, 2, True),
        ("data_quality_summary", True, 0, False),
    ]
    error_pattern = (
        "kpi_summary has 2.*monthly_sales is absent.*data_quality_summary has 0"
    )
    with pytest.raises(IncompleteReportsError, match=error_pattern):
        audit.reconcile_reports(invalid_reports)
    with pytest.raises(IncompleteReportsError, match="kpi_summary"):
        audit.reconcile_reports({})


def test_audit_continues_after_rejected_report_set(spark, reports, caplog):
    partial_reports = {
        name: df for name, df in reports.items() if name != "monthly_sales"
    }
    audit_df = audit.audit_report_sets(
        spark, {"partial": partial_reports, "whole": reports}
    )
    assert audit_df.count() == 12
    assert collect_rows(audit_df.filter("NOT ok")) == [
        ("partial", "monthly_sales", False, None, False)
    ]
    (log_message,) = caplog.messages
    assert (
        "'partial' is refused" in log_message
        and "monthly_sales is absent" in log_message
    )


def test_row_checks_detect_errors_that_cancel_out_in_totals(reports):
    shifted_orders = F.expr(
        "repeat_customer_orders + IF(month(order_month) = 1, 1, -1)"
    )
    tampered_reports = replace_report_column(
        reports, "customer_monthly", "repeat_customer_orders", shifted_orders
    )
    tampered_reports = replace_report_column(
        tampered_reports,
        "country_performance",
        "known_customers",
        F.col("known_customers") * 2,
    )
    audit.reconcile_reports(tampered_reports)
    assert_same_rows(
        check_report_rows(tampered_reports).filter("failed_rows > 0"),
        [
            ("customer_monthly", "every order is new or repeat", 2, 2, "2011-01-01"),
            (
                "country_performance",
                "customers are within the headline",
                3,
                1,
                "France",
            ),
        ],
    )
