"""Sales trends. All windows run at daily or monthly grain, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.predicates import has_customer, is_sale
from tillbook.functions.scalars import month_index, safe_ratio, transaction_date
from tillbook.operators.calendars import fill_calendar
from tillbook.operators.joins import union_all
from tillbook.plans import models
from tillbook.storage.workspace import checkpoint

SALES_WINDOW_DAYS = 7
ACTIVITY_WINDOW_DAYS = 30


def _activity_changes(documents: DataFrame) -> DataFrame:
    """Compute the daily net change in the number of customers with a sale in the rolling window.

    Each sale starts an activity interval that ends when the window expires or the customer buys again. A customer's
    intervals never overlap, so a running sum of +1/-1 deltas gives an exact count without exploding to daily rows.
    """
    sale_dates = (
        documents.filter(is_sale() & has_customer())
        .select("customer_id", "transaction_date")
        .distinct()
    )
    next_date = F.lead("transaction_date").over(
        Window.partitionBy("customer_id").orderBy("transaction_date")
    )
    intervals = sale_dates.withColumn(
        "ends", F.least(next_date, F.date_add("transaction_date", ACTIVITY_WINDOW_DAYS))
    )
    deltas = intervals.selectExpr(
        "stack(2, transaction_date, 1, ends, -1) AS (transaction_date, step)"
    )
    return deltas.groupBy("transaction_date").agg(
        F.sum("step").alias("activity_change")
    )


def daily_sales_trend(transactions: DataFrame) -> DataFrame:
    """Compute gap-filled daily sales, rolling 7-day sales and 30-day active customers."""
    documents = checkpoint(models.aggregate_documents(transactions, "transaction_date"))
    daily_totals = documents.groupBy("transaction_date").agg(
        measures.gross_sales(),
        measures.net_recorded_value(),
        measures.completed_orders(),
    )
    date_window = Window.orderBy("transaction_date")
    rolling_measures = {
        "gross_sales_7d": F.sum("gross_sales").over(
            date_window.rowsBetween(1 - SALES_WINDOW_DAYS, 0)
        ),
        "active_customers_30d": F.sum("activity_change").over(date_window),
    }
    return (
        fill_calendar(daily_totals, "transaction_date", "day")
        .join(_activity_changes(documents), "transaction_date", "left")
        .fillna(0)
        .withColumns(rolling_measures)
        .drop("activity_change")
    )


def monthly_growth(transactions: DataFrame) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date sales by country."""
    monthly = (
        models.filter_sales(transactions)
        .groupBy("country", "transaction_month")
        .agg(measures.gross_sales())
    )
    month_window = Window.partitionBy("country").orderBy(
        month_index("transaction_month")
    )
    ytd_window = Window.partitionBy("country", F.year("transaction_month")).orderBy(
        "transaction_month"
    )

    def lag_sales(months: int) -> Column:
        return F.first("gross_sales").over(month_window.rangeBetween(-months, -months))

    def growth_rate(baseline_col: str) -> Column:
        return safe_ratio(F.col("gross_sales") - F.col(baseline_col), baseline_col)

    with_lags = monthly.withColumns(
        {"previous_month_sales": lag_sales(1), "previous_year_sales": lag_sales(12)}
    )
    return with_lags.withColumns(
        {
            "month_growth": growth_rate("previous_month_sales"),
            "year_growth": growth_rate("previous_year_sales"),
            "year_to_date_sales": F.sum("gross_sales").over(ytd_window),
        }
    )


def kpis_by_delivery_date(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the cumulative KPIs that a refresh would have reported as of each delivery date.

    Attributing each invoice and customer to its first-seen date turns exact distinct counts into running sums.
    Lines are scanned once regardless of the number of dates. Historical rows have a null delivery date.
    """
    lines = union_all([history, deliveries]).withColumn(
        "delivery_date", transaction_date("delivered_at")
    )
    documents = checkpoint(models.aggregate_documents(lines, "delivery_date"))
    daily_totals = documents.groupBy("delivery_date").agg(
        F.sum("line_count").alias("curated_rows"),
        measures.gross_sales(),
        measures.net_recorded_value(),
    )
    first_seen = F.when(
        F.bool_and(F.col("delivery_date").isNotNull()), F.min("delivery_date")
    )
    first_seen_counts = (
        models.unpivot_distinct_measures(
            documents, ["delivery_date"], measures.DISTINCT_COUNTS
        )
        .groupBy("measure", "value")
        .agg(first_seen.alias("delivery_date"))
        .groupBy("delivery_date")
        .agg(*measures.value_counts(measures.DISTINCT_COUNTS))
    )
    deltas = union_all([daily_totals, first_seen_counts]).fillna(0)
    date_window = Window.orderBy(F.asc_nulls_first("delivery_date"))
    running_sums = {
        column: F.sum(column).over(date_window)
        for column in deltas.columns
        if column != "delivery_date"
    }
    return deltas.withColumns(running_sums).dropna(subset="delivery_date").distinct()
