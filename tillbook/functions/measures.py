"""Named aggregate expressions for use in ``agg`` with any grouping keys.

Measures read the columns of the line model. They return the same results on pre-aggregated lines
(see ``plans.models.aggregate_lines``), so reports can avoid running expensive aggregates on raw lines.
Each measure is cached because Column objects are immutable and take many JVM calls to build.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.predicates import (
    is_adjustment,
    is_cancellation,
    is_sale,
    quality_flags,
)
from tillbook.functions.scalars import (
    absolute_value,
    default_if_null,
    money,
    round_ratio,
    safe_ratio,
)

MISSING_DESCRIPTION = "(missing description)"

# Maps each distinct-count measure to its row predicate and the column to count.
DISTINCT_COUNTS = {
    "completed_orders": (is_sale, "invoice"),
    "cancellation_documents": (is_cancellation, "invoice"),
    "known_customers": (is_sale, "customer_id"),
}


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional condition, defaulting to zero."""
    value = F.col(value) if isinstance(value, str) else value
    return default_if_null(F.sum(value if where is None else F.when(where, value)), 0)


def money_total(
    amount: Column | str = "line_amount", where: Column | None = None
) -> Column:
    """Return the ``total`` of an amount, cast to the money type."""
    return money(total(amount, where))


@cache
def row_class_counts(weight: str | None = None) -> tuple[Column, ...]:
    """Count lines overall and per class. For pre-aggregated input, ``weight`` names the line count column."""
    line_count = F.col(weight) if weight else F.lit(1)
    return (
        total(line_count).alias("curated_rows"),
        total(line_count, is_sale()).alias("sale_rows"),
        total(line_count, is_cancellation()).alias("cancellation_rows"),
        total(line_count, is_adjustment()).alias("adjustment_rows"),
    )


@cache
def quality_defect_counts(merged: bool = False) -> tuple[Column, ...]:
    """Count lines with each data quality defect. If ``merged`` is set, sum the pre-aggregated counts."""
    flags = {f"{defect}_rows": flag for defect, flag in quality_flags().items()}
    return tuple(
        (total(name) if merged else F.count_if(flag)).alias(name)
        for name, flag in flags.items()
    )


@cache
def gross_sales() -> Column:
    """Sum the amounts of sale lines."""
    return money_total(where=is_sale()).alias("gross_sales")


@cache
def net_recorded_value() -> Column:
    """Sum the signed amounts of all lines, including cancellations and adjustments."""
    return money_total().alias("net_recorded_value")


@cache
def cancellation_value() -> Column:
    """Sum absolute cancellation amounts so that opposite signs do not net out."""
    return money_total(absolute_value("line_amount"), is_cancellation()).alias(
        "cancellation_value"
    )


@cache
def signed_class_values() -> tuple[Column, ...]:
    """Sum signed amounts per line class. Unlike ``cancellation_value``, these add up to the net value."""
    return (
        money_total(where=is_sale()).alias("sale_value"),
        money_total(where=is_cancellation()).alias("cancellation_value"),
        money_total(where=is_adjustment()).alias("adjustment_value"),
    )


@cache
def quantity_sold() -> Column:
    """Sum the quantities of sale lines."""
    return total("quantity", is_sale()).alias("quantity_sold")


@cache
def cancelled_quantity() -> Column:
    """Sum absolute cancelled quantities, casting to long first because ``abs`` overflows on the minimum int."""
    abs_quantity = absolute_value(F.col("quantity").cast("long"))
    return total(abs_quantity, is_cancellation()).alias("cancelled_quantity")


@cache
def counted_value(measure: str) -> Column:
    """Return the value to count for a distinct-count measure, or null if the line does not qualify."""
    predicate, column = DISTINCT_COUNTS[measure]
    return F.when(predicate(), F.col(column))


def value_counts(counts: Iterable[str]) -> list[Column]:
    """Compute the named distinct counts over deduplicated rows from ``plans.models.unpivot_distinct_measures``."""
    return [
        F.count_if(F.col("measure") == measure).alias(measure) for measure in counts
    ]


def _distinct_count(measure: str) -> Column:
    return F.count_distinct(counted_value(measure)).alias(measure)


@cache
def completed_orders() -> Column:
    """Count distinct invoices with a sale line, including those without a customer ID."""
    return _distinct_count("completed_orders")


@cache
def cancellation_documents() -> Column:
    """Count distinct invoices with a cancellation line."""
    return _distinct_count("cancellation_documents")


@cache
def known_customers() -> Column:
    """Count distinct identified customers with a sale line."""
    return _distinct_count("known_customers")


@cache
def average_order_value(
    gross: str = "gross_sales", orders: str = "completed_orders"
) -> Column:
    """Compute sales per order from aggregated columns, rounded to three decimals; null if there are no orders."""
    return round_ratio(safe_ratio(gross, orders), 3).alias("average_order_value")


@cache
def cancellation_document_rate(
    cancellations: str = "cancellation_documents", orders: str = "completed_orders"
) -> Column:
    """Compute cancellation documents as a percentage of all documents. This is not a per-order return rate."""
    rate = safe_ratio(
        F.col(cancellations) * 100.0, F.col(orders) + F.col(cancellations)
    )
    return round_ratio(rate, 2).alias("cancellation_document_rate_pct")


@cache
def reporting_period(column: str, first: str, last: str) -> tuple[Column, Column]:
    """Return the min and max of a date or timestamp column, aliased as ``first`` and ``last``."""
    return F.min(column).alias(first), F.max(column).alias(last)


@cache
def dated_description() -> Column:
    """Return the latest non-null description and its timestamp, breaking ties with the maximum description."""
    has_description = F.col("description").isNotNull()
    return F.max(F.when(has_description, F.struct("invoice_timestamp", "description")))


def description_text(description_struct: Column) -> Column:
    """Extract the text from a ``dated_description`` struct, using a placeholder if it is null."""
    return default_if_null(
        description_struct["description"], MISSING_DESCRIPTION
    ).alias("description")


@cache
def latest_description() -> Column:
    """Return a product's latest description."""
    return description_text(dated_description())


@cache
def first_order() -> Column:
    """Return the earliest order in a group with its value, breaking ties lexicographically by invoice."""
    return F.min(F.struct("order_timestamp", "invoice", "order_value"))


@cache
def customer_activity() -> tuple[Column, ...]:
    """Count active customers and their orders over rows from ``plans.models.customer_months``."""
    return F.count("*").alias("active_known_customers"), total("orders").alias(
        "known_customer_orders"
    )


@cache
def new_repeat_split() -> tuple[Column, ...]:
    """Split orders and sales into new and repeat totals over rows from ``plans.models.customer_months``."""
    return (
        total("new_orders").alias("new_customer_orders"),
        total(F.col("orders") - F.col("new_orders")).alias("repeat_customer_orders"),
        money_total("new_sales").alias("new_customer_sales"),
        money_total(F.col("sales") - F.col("new_sales")).alias("repeat_customer_sales"),
    )
