"""Line classification predicates and data quality flags."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of row_class.
SALE = "sale"
CANCELLATION = "cancellation"
ADJUSTMENT = "other_adjustment"

# Values of customer_order_type.
NEW = "new"
REPEAT = "repeat"


@cache
def is_billable() -> Column:
    """Return whether a line has both a positive quantity and a positive price."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


@cache
def row_class() -> Column:
    """Classify a line. ``is_cancelled`` takes precedence, regardless of invoice prefix or amount sign."""
    return (
        F.when(F.col("is_cancelled"), CANCELLATION)
        .when(is_billable(), SALE)
        .otherwise(ADJUSTMENT)
    )


@cache
def is_sale() -> Column:
    """Return whether a row of the line model is a sale."""
    return F.col("row_class") == SALE


@cache
def is_cancellation() -> Column:
    """Return whether a row of the line model is a cancellation."""
    return F.col("row_class") == CANCELLATION


@cache
def is_adjustment() -> Column:
    """Return whether a row of the line model is neither a sale nor a cancellation."""
    return F.col("row_class") == ADJUSTMENT


@cache
def has_customer() -> Column:
    """Return whether ``customer_id`` is non-null. An empty string counts as a known customer."""
    return F.col("customer_id").isNotNull()


def quality_flags() -> dict[str, Column]:
    """Return data quality flags by name. Flags can overlap, and empty strings do not count as missing."""
    return {
        "missing_description": F.col("description").isNull(),
        "missing_customer_id": F.col("customer_id").isNull(),
        "non_positive_quantity": F.col("quantity") <= 0,
        "non_positive_price": F.col("unit_price") <= 0,
    }
