"""Display formats, attached as column metadata so that stored values keep their data types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.plans.reports import REPORTS, ReportSet

METADATA_KEY = "display_format"

# Spreadsheet format codes and the report columns they apply to. Columns ending in _pct are percentages.
MONEY_FORMAT = "#,##0.000"
DATE_FORMAT = "yyyy-mm-dd"
TIMESTAMP_FORMAT = "yyyy-mm-dd hh:mm:ss"
PERCENT_FORMAT = "0.00"
COLUMN_FORMATS = {
    "gross_sales": MONEY_FORMAT,
    "net_recorded_value": MONEY_FORMAT,
    "average_order_value": MONEY_FORMAT,
    "cancellation_value": MONEY_FORMAT,
    "new_customer_sales": MONEY_FORMAT,
    "repeat_customer_sales": MONEY_FORMAT,
    "sale_value": MONEY_FORMAT,
    "adjustment_value": MONEY_FORMAT,
    "transaction_month": DATE_FORMAT,
    "order_month": DATE_FORMAT,
    "first_transaction_date": DATE_FORMAT,
    "last_transaction_date": DATE_FORMAT,
    "earliest_timestamp": TIMESTAMP_FORMAT,
    "latest_timestamp": TIMESTAMP_FORMAT,
}

# Cast timestamps to strings, because date_format would shift values that fall in a daylight-saving gap.
_RENDERERS = {
    MONEY_FORMAT: lambda value: F.format_number(value, 3),
    DATE_FORMAT: lambda value: value.cast("string"),
    TIMESTAMP_FORMAT: lambda value: F.substring_index(value.cast("string"), ".", 1),
    PERCENT_FORMAT: lambda value: value.cast("decimal(38,2)").cast("string"),
}


def get_display_format(column: str) -> str | None:
    """Return the format code for a column name, or None for unformatted columns such as counts and text."""
    return PERCENT_FORMAT if column.endswith("_pct") else COLUMN_FORMATS.get(column)


def format_report_columns(report: DataFrame) -> DataFrame:
    """Attach display format metadata to a report's columns based on their names."""
    formatted_columns = {
        column: F.col(column).alias(column, metadata={METADATA_KEY: format_code})
        for column in report.columns
        if (format_code := get_display_format(column))
    }
    return report.select(
        *(formatted_columns.get(column, column) for column in report.columns)
    )


def row_key(report_name: str) -> Column:
    """Return the report's key column as a string, or the literal ``all`` for the single-row summaries."""
    key = REPORTS[report_name].key
    return (F.col(key).cast("string") if key else F.lit("all")).alias("row_key")


def _render_report_cells(name: str, report: DataFrame) -> DataFrame:
    formats = {
        field.name: field.metadata[METADATA_KEY]
        for field in report.schema
        if METADATA_KEY in field.metadata
    }
    cells = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(format_code).alias("display_format"),
            _RENDERERS[format_code](F.col(column)).alias("display_text"),
        )
        for column, format_code in formats.items()
    ]
    return report.select(
        F.lit(name).alias("report"), row_key(name), F.inline(F.array(*cells))
    )


def render_cells(reports: ReportSet) -> DataFrame:
    """Return one row with the rendered text for each cell whose column has display format metadata."""
    return union_all(
        _render_report_cells(name, report) for name, report in reports.items()
    )
