"""Catalog of each published table's stable name, title, order and cell range, for consumers to use across refreshes."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.plans.reports import ReportSet

# The title of each report, in publication order.
TITLES = {
    "kpi_summary": "KPI Summary",
    "monthly_sales": "Monthly Sales",
    "product_performance": "Products",
    "country_performance": "Countries",
    "customer_monthly": "Customers Monthly",
    "data_quality_summary": "Data Quality",
}


def table_name(report_name: str) -> str:
    """Return the table name that a dashboard binds to, such as ``tblKpiSummary``."""
    return "tbl" + report_name.title().replace("_", "")


def _column_letters(column_number: int) -> str:
    """Convert a 1-based column number to spreadsheet column letters: A to Z, then AA and so on."""
    quotient, remainder = divmod(column_number - 1, len(string.ascii_uppercase))
    return (_column_letters(quotient) if quotient else "") + string.ascii_uppercase[
        remainder
    ]


def _build_catalog_entry(report_name: str, position: int, column_count: int) -> Column:
    row_count = F.col(report_name)
    return F.struct(
        F.lit(report_name).alias("report"),
        F.lit(position).alias("sort_position"),
        F.lit(TITLES[report_name]).alias("title"),
        F.lit(table_name(report_name)).alias("table_name"),
        row_count.alias("row_count"),
        F.lit(column_count).alias("column_count"),
        F.format_string(f"A1:{_column_letters(column_count)}%d", row_count + 1).alias(
            "cell_range"
        ),
    )


def build_report_catalog(reports: ReportSet, control_totals: DataFrame) -> DataFrame:
    """Build one catalog row per report using the audited row counts. ``cell_range`` covers the header and all rows."""
    entries = [
        _build_catalog_entry(name, position, len(reports[name].columns))
        for position, name in enumerate(TITLES, start=1)
    ]
    return control_totals.select(F.inline(F.array(*entries)))
