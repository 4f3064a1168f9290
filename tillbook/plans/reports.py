"""Definitions of the six reports. Each has its own grain, and they are never joined to one another."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.predicates import is_adjustment
from tillbook.functions.scalars import transaction_date
from tillbook.operators.joins import union_all
from tillbook.plans import models
from tillbook.session import create_literal_df
from tillbook.storage.workspace import checkpoint_all

ReportSet = Mapping[str, DataFrame]


def sort_by_month(report: DataFrame, month: str) -> DataFrame:
    """Sort a report by month, ascending. Missing months are not filled in."""
    return report.orderBy(month)


def gross_sales_order(key: str) -> list[Column]:
    """Return sort expressions for descending gross sales, with ``key`` as the tiebreaker."""
    return [F.desc("gross_sales"), F.asc(key)]


def sort_by_gross_sales(report: DataFrame, key: str) -> DataFrame:
    """Sort a report by ``gross_sales_order``."""
    return report.orderBy(*gross_sales_order(key))


def sales_measures() -> list[Column]:
    """Return the sums and distinct counts reported for each month or country."""
    return [
        measures.gross_sales(),
        measures.cancellation_value(),
        measures.net_recorded_value(),
        measures.completed_orders(),
        measures.cancellation_documents(),
        measures.known_customers(),
    ]


def kpi_summary(transactions: DataFrame) -> DataFrame:
    """Build the single-row KPI summary: line counts, sales, orders, customers, cancellation rate and date range."""
    return _headline_report(models.aggregate_documents(transactions))


def headline_coverage() -> list[Column]:
    """Return aggregates over ``models.aggregate_documents`` for line counts by class and the overall date range."""
    return [
        *measures.row_class_counts("line_count"),
        transaction_date(F.min("invoice_timestamp")).alias("first_transaction_date"),
        transaction_date(F.max("last_timestamp")).alias("last_transaction_date"),
    ]


def _headline_report(documents: DataFrame) -> DataFrame:
    return kpi_layout(documents.agg(*headline_coverage(), *sales_measures()))


def kpi_layout(totals: DataFrame) -> DataFrame:
    """Derive the KPI ratios from aggregated totals and select the columns in report order."""
    return totals.select(
        "curated_rows",
        "sale_rows",
        "cancellation_rows",
        "adjustment_rows",
        "gross_sales",
        "net_recorded_value",
        "completed_orders",
        measures.average_order_value(),
        "cancellation_documents",
        measures.cancellation_document_rate(),
        "known_customers",
        "first_transaction_date",
        "last_transaction_date",
    )


def monthly_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate sales, cancellations, orders and customers by line-level transaction month."""
    return sort_by_month(
        _monthly_report(models.aggregate_documents(transactions, "transaction_month")),
        "transaction_month",
    )


def _monthly_report(documents: DataFrame) -> DataFrame:
    return documents.groupBy("transaction_month").agg(*sales_measures())


def country_performance(transactions: DataFrame) -> DataFrame:
    """Aggregate sales, orders, cancellations and customers by country, including countries with no sales."""
    return sort_by_gross_sales(
        _market_report(models.aggregate_documents(transactions, "country")), "country"
    )


def _market_report(documents: DataFrame) -> DataFrame:
    return country_layout(documents.groupBy("country").agg(*sales_measures()))


def country_layout(totals: DataFrame) -> DataFrame:
    """Derive each country's average order value from aggregated totals and select the columns in report order."""
    return totals.select(
        "country",
        "gross_sales",
        "completed_orders",
        measures.average_order_value(),
        "cancellation_documents",
        "cancellation_value",
        "known_customers",
        "net_recorded_value",
    )


def product_totals(product_entries: DataFrame) -> DataFrame:
    """Aggregate all product measures except distinct counts by stock code, including adjustment-only codes."""
    return product_entries.groupBy("stock_code").agg(
        measures.dated_description().alias("dated_description"),
        measures.total("line_count", ~is_adjustment()).alias("traded_rows"),
        measures.quantity_sold(),
        measures.gross_sales(),
        measures.cancelled_quantity(),
        measures.cancellation_value(),
        measures.net_recorded_value(),
    )


def filter_traded_products(totals: DataFrame) -> DataFrame:
    """Keep stock codes with a sale or a cancellation. Filtering after aggregation retains their adjustments."""
    return totals.filter(F.col("traded_rows") > 0)


def product_performance(transactions: DataFrame) -> DataFrame:
    """Report the latest description, units, sales, orders, customers and cancellations by stock code."""
    return sort_by_gross_sales(
        _product_report(models.aggregate_product_entries(transactions), transactions),
        "stock_code",
    )


def _product_report(product_entries: DataFrame, transactions: DataFrame) -> DataFrame:
    # Compute each distinct count separately so that it shuffles only two narrow columns and no sums.
    sales_by_product = models.filter_sales(transactions).groupBy("stock_code")
    totals = (
        product_totals(product_entries)
        .join(sales_by_product.agg(measures.completed_orders()), "stock_code", "left")
        .join(sales_by_product.agg(measures.known_customers()), "stock_code", "left")
        .fillna(0, ["completed_orders", "known_customers"])
    )
    return product_layout(totals)


def product_layout(totals: DataFrame) -> DataFrame:
    """Filter aggregated totals to traded products and select the columns in report order."""
    return filter_traded_products(totals).select(
        "stock_code",
        measures.description_text(F.col("dated_description")),
        "quantity_sold",
        "gross_sales",
        "completed_orders",
        "known_customers",
        "cancelled_quantity",
        "cancellation_value",
        "net_recorded_value",
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate customer measures by order month.

    ``orders`` must contain each customer's full history. Order sequence numbers are optional.
    """
    activity_by_month = models.customer_months(orders).groupBy("order_month")
    return activity_by_month.agg(
        *measures.customer_activity(), *measures.new_repeat_split()
    )


def customer_monthly(orders: DataFrame) -> DataFrame:
    """Report active customers and new versus repeat orders and sales by order month."""
    return sort_by_month(customer_totals(orders), "order_month")


def _customer_monthly_report(transactions: DataFrame) -> DataFrame:
    return customer_monthly(models.known_orders(transactions))


def data_quality_summary(transactions: DataFrame) -> DataFrame:
    """Summarise all lines in a single row: class counts, defect counts, signed values and time range."""
    return transactions.agg(
        *measures.row_class_counts(),
        *measures.quality_defect_counts(),
        *measures.signed_class_values(),
        measures.net_recorded_value(),
        *measures.reporting_period(
            "invoice_timestamp", "earliest_timestamp", "latest_timestamp"
        ),
    )


def quality_totals(product_entries: DataFrame) -> DataFrame:
    """``data_quality_summary``, from ``models.product_entries`` that are already at hand."""
    return product_entries.agg(
        *measures.row_class_counts("line_count"),
        *measures.quality_defect_counts(merged=True),
        *measures.signed_class_values(),
        measures.net_recorded_value(),
        F.min("first_timestamp").alias("earliest_timestamp"),
        F.max("invoice_timestamp").alias("latest_timestamp"),
    )


class Report(NamedTuple):
    """A report definition: the function that builds it from the line model, and metadata for reading it.

    ``key`` is the unique key column, or None for the single-row summaries. ``sales`` is the SQL expression
    for a row's sales amount.
    """

    build: Callable[[DataFrame], DataFrame]
    short_name: str
    key: str | None = None
    sort: Callable[[DataFrame, str], DataFrame] | None = None
    sales: str = "gross_sales"

    def ordered(self, df: DataFrame) -> DataFrame:
        """Apply the report's sort order, which is not preserved when a table is stored as multiple files."""
        return self.sort(df, self.key) if self.sort else df


REPORTS = {
    "kpi_summary": Report(kpi_summary, "kpi"),
    "monthly_sales": Report(
        monthly_sales, "monthly", "transaction_month", sort_by_month
    ),
    "product_performance": Report(
        product_performance, "product", "stock_code", sort_by_gross_sales
    ),
    "country_performance": Report(
        country_performance, "country", "country", sort_by_gross_sales
    ),
    "customer_monthly": Report(
        _customer_monthly_report,
        "customer",
        "order_month",
        sort_by_month,
        sales="new_customer_sales + repeat_customer_sales",
    ),
    "data_quality_summary": Report(data_quality_summary, "quality", sales="sale_value"),
}


def run_report(lines: DataFrame, name: str) -> DataFrame:
    """Build the named report from transaction lines."""
    if name not in REPORTS:
        raise KeyError(
            f"There is no report {name!r}; choose from {', '.join(REPORTS)}."
        )
    return REPORTS[name].build(models.analytics_transactions(lines))


def run_all_reports(lines: DataFrame, ordered: bool = True) -> dict[str, DataFrame]:
    """Build all six reports, keyed by name in a fixed order. Rows are sorted only if ``ordered`` is true.

    The reports share two checkpointed aggregates: one by document and one by product. The KPI and data quality
    reports use different aggregates, so reconciliation compares independently computed totals.
    """
    transactions = models.analytics_transactions(lines)
    documents, product_entries = checkpoint_all(
        models.aggregate_documents(transactions, "transaction_month", "country"),
        models.aggregate_product_entries(transactions),
    )
    reports = {
        "kpi_summary": _headline_report(documents),
        "monthly_sales": _monthly_report(documents),
        "product_performance": _product_report(product_entries, transactions),
        "country_performance": _market_report(documents),
        "customer_monthly": customer_totals(models.documents_to_orders(documents)),
        "data_quality_summary": quality_totals(product_entries),
    }
    return {
        name: REPORTS[name].ordered(report) if ordered else report
        for name, report in reports.items()
    }


def report_row_counts(reports: ReportSet) -> DataFrame:
    """Return one row per report with its ``row_count`` and ``sales_total``."""
    report_rows = union_all(
        report.selectExpr(
            f"'{name}' AS report", "1 AS counted", f"{REPORTS[name].sales} AS sales"
        )
        for name, report in reports.items()
    )
    # Add an uncounted placeholder row per report so that empty reports still appear in the result.
    placeholders = create_literal_df(
        report_rows.sparkSession, [(name,) for name in reports], "report string"
    )
    agg_exprs = F.count("counted").alias("row_count"), measures.money_total(
        "sales"
    ).alias("sales_total")
    return union_all([report_rows, placeholders]).groupBy("report").agg(*agg_exprs)


def report_overview(reports: ReportSet) -> DataFrame:
    """Return a single row with each report's row count and the main KPIs."""
    row_counts = [
        report.agg(F.count("*")).scalar().alias(f"{REPORTS[name].short_name}_rows")
        for name, report in reports.items()
    ]
    kpi_columns = [
        "gross_sales",
        "net_recorded_value",
        "completed_orders",
        "known_customers",
    ]
    return reports["kpi_summary"].select(*row_counts, *kpi_columns)
