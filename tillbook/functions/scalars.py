"""Scalar column expressions for dates, monetary amounts and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import MONEY


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def transaction_date(timestamp: Column | str) -> Column:
    """Return the wall-clock date of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month. Truncating the date avoids depending on the session time zone."""
    return F.trunc(transaction_date(timestamp), "month")


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def absolute_value(number: Column | str) -> Column:
    """Return the absolute value of a number."""
    return F.abs(number)


def default_if_null(value: Column | str, default) -> Column:
    """Replace nulls in ``value`` with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def money(amount: Column | str) -> Column:
    """An exact total as reports show it: decimal(38,3), and zero when there was nothing to add."""
    return default_if_null(amount, 0).cast(MONEY)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def round_ratio(ratio: Column, places: int) -> Column:
    """Scale a double, round half away from zero and scale back.

    ``round(x, places)`` uses the decimal representation instead, and rounds 1.001 / 2 to 0.501, not 0.5.
    """
    scale = 10.0**places
    return F.round(ratio * scale) / scale
