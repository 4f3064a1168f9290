"""Streaming daily sales totals. Lines arriving more than a week late are stored separately for restatement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import measures
from tillbook.functions.predicates import is_sale
from tillbook.functions.scalars import transaction_date
from tillbook.session import setting
from tillbook.storage.versions import Change
from tillbook.streaming.sinks import append_to_folder, merge_into_tables

DAILY_SALES = "daily_sales"
LATE_LINES_FOLDER = "late_lines"
ALLOWED_LATENESS_DAYS = 7

# The state has one row per calendar day, regardless of input volume.
_STATE_PARTITIONS = 4


def is_late() -> Column:
    """Check whether a line is late using its own delivery time. A watermark would depend on processing order."""
    return (
        F.datediff(transaction_date("delivered_at"), "transaction_date")
        > ALLOWED_LATENESS_DAYS
    )


def aggregate_daily_sales(deliveries: DataFrame) -> DataFrame:
    """Return daily row counts and gross sales, split into on-time and late deliveries."""
    late = is_late()
    return deliveries.groupBy("transaction_date").agg(
        F.count_if(~late).alias("on_time_rows"),
        measures.money_total(where=is_sale() & ~late).alias("on_time_gross_sales"),
        F.count_if(late).alias("late_rows"),
        measures.money_total(where=is_sale() & late).alias("late_gross_sales"),
    )


def _upsert_days(change: Change, days: DataFrame) -> None:
    change.upsert(DAILY_SALES, days, ["transaction_date"])


def start_daily_sales(
    deliveries: DataFrame, destination: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start two streaming queries: one upserts daily totals, and the other appends late lines with all columns."""
    with setting(
        deliveries.sparkSession, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
    ):
        totals_query = merge_into_tables(
            aggregate_daily_sales(deliveries), _upsert_days, destination, interval
        )
    return [
        totals_query,
        append_to_folder(
            deliveries.filter(is_late()), f"{destination}/{LATE_LINES_FOLDER}", interval
        ),
    ]
