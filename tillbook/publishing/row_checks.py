"""Row-level checks on the reports.

The reconciliation rules compare grand totals, so they miss offsetting errors between rows and incorrect
distinct counts. These checks find such rows. They are informational and do not block publication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.plans.reports import ReportSet
from tillbook.publishing.display import row_key

_ORDER_COUNT_CHECKS = {
    "sales come with an order": "gross_sales = 0 OR completed_orders > 0",
    "orders are within the headline": "completed_orders BETWEEN 0 AND headline.completed_orders",
    "customers are within the headline": "known_customers BETWEEN 0 AND headline.known_customers",
    "cancelled value is a magnitude": "cancellation_value >= 0",
}

# SQL predicates that every row must satisfy, by report. "headline" refers to the single kpi_summary row.
ROW_CHECKS = {
    "monthly_sales": _ORDER_COUNT_CHECKS,
    "product_performance": _ORDER_COUNT_CHECKS,
    "country_performance": _ORDER_COUNT_CHECKS,
    "customer_monthly": {
        "every order is new or repeat": "new_customer_orders + repeat_customer_orders = known_customer_orders",
        "no customer is new twice": "new_customer_orders <= active_known_customers",
        "every active customer has an order": "active_known_customers <= known_customer_orders",
        "customers are within the headline": "active_known_customers <= headline.known_customers",
    },
}


def _evaluate_row_checks(name: str, report: DataFrame, kpi_totals: Column) -> DataFrame:
    results = [
        F.expr(f"({condition}) IS NOT TRUE").alias(check)
        for check, condition in ROW_CHECKS[name].items()
    ]
    id_columns = [F.lit(name).alias("report"), row_key(name)]
    return report.withColumn("headline", kpi_totals).unpivot(
        id_columns, results, "check_name", "failed"
    )


def check_report_rows(reports: ReportSet) -> DataFrame:
    """Return the checked and failed row counts and the first failing key for each non-empty report and check."""
    kpi_totals = (
        reports["kpi_summary"]
        .select(F.struct("completed_orders", "known_customers"))
        .scalar()
    )
    results = union_all(
        _evaluate_row_checks(name, reports[name], kpi_totals) for name in ROW_CHECKS
    )
    return results.groupBy("report", "check_name").agg(
        F.count("*").alias("checked_rows"),
        F.count_if("failed").alias("failed_rows"),
        F.min(F.when(F.col("failed"), F.col("row_key"))).alias("first_failed_key"),
    )
