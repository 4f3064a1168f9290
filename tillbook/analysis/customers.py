"""Acquisition, retention and churn analysis for known customers.

Orders are aggregated to customer-day or customer-month grain before any window function runs. This limits
skew: even a customer with most of the invoice lines contributes at most one row per day or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.scalars import month_index, safe_ratio, transaction_date
from tillbook.operators.calendars import fill_calendar
from tillbook.operators.ranking import top_per_group, with_quantile_bands
from tillbook.plans import models, reports
from tillbook.storage.workspace import checkpoint


def customer_profiles(transactions: DataFrame) -> DataFrame:
    """Return days since last sale, order count and gross sales for each customer."""
    customers = (
        models.filter_known_sales(transactions)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_timestamp").alias("last_sale"),
            measures.completed_orders(),
            measures.gross_sales(),
        )
    )
    recency = F.datediff(
        models.latest_date(transactions), transaction_date("last_sale")
    )
    return customers.select(
        "customer_id", recency.alias("recency_days"), "completed_orders", "gross_sales"
    )


def customer_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, based on how many rank lower."""
    rfm_metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("completed_orders"),
        "monetary_score": F.col("gross_sales"),
    }
    return with_quantile_bands(
        checkpoint(customer_profiles(transactions)), rfm_metrics, bands=5
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, orders, sales and retention by monthly cohort and months since first order."""
    cohort_age = (month_index("order_month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = (
        models.customer_months(orders)
        .groupBy("cohort_month", cohort_age)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("completed_orders"),
            F.sum("sales").alias("order_sales"),
        )
    )
    # Every customer is active in their cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_customers"),
        "active_customers",
        "completed_orders",
        "order_sales",
        safe_ratio("active_customers", cohort_size).alias("retention"),
    )


def customer_lifecycle_monthly(orders: DataFrame) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per month."""
    previous_order_month = F.lag("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    months_inactive = F.col("absence")
    monthly_counts = (
        orders.select("customer_id", "order_month")
        .distinct()
        .withColumn(
            "absence",
            month_index("order_month") - month_index(previous_order_month) - 1,
        )
        .groupBy("order_month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(months_inactive.isNull()).alias("new_customers"),
            F.count_if(months_inactive == 0).alias("retained_customers"),
            F.count_if(months_inactive > 0).alias("returned_customers"),
        )
    )
    previous_active_count = F.lag("active_customers", default=0).over(
        Window.orderBy("order_month")
    )
    lapsed_count = previous_active_count - F.col("retained_customers")
    return fill_calendar(monthly_counts, "order_month", "month").withColumn(
        "lapsed_customers", lapsed_count
    )


def repeat_order_gaps(transactions: DataFrame) -> DataFrame:
    """Summarize days between orders per repeat customer and flag those inactive beyond their longest gap."""
    orders = models.known_orders(transactions)
    order_days = orders.select(
        "customer_id", transaction_date("order_timestamp").alias("day")
    ).distinct()
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    )
    gap_stats = (
        order_days.withColumn("gap", gap_days)
        .dropna(subset="gap")
        .groupBy("customer_id")
        .agg(
            (F.count("*") + 1).alias("order_days"),
            F.min_by("gap", "day").alias("first_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("day").alias("last_day"),
        )
    )
    days_since_last = F.datediff(models.latest_date(transactions), "last_day")
    is_overdue = days_since_last > F.col("longest_gap_days")
    return gap_stats.withColumns(
        {"days_since_last": days_since_last, "overdue": is_overdue}
    ).drop("last_day")


def customer_concentration(transactions: DataFrame, leaders: int = 10) -> DataFrame:
    """Measure monthly sales concentration among known customers.

    Only customers with positive sales in the month are included. ``effective_customers`` is the inverse of the
    Herfindahl index: the number of equal-sized customers that would give the same concentration.
    """
    keys = ["transaction_month"]
    sales = F.col("gross_sales")
    monthly_sales = (
        models.filter_known_sales(transactions)
        .groupBy(*keys, "customer_id")
        .agg(measures.gross_sales())
    )
    customers = checkpoint(monthly_sales.filter(sales > 0))
    totals = customers.groupBy(*keys).agg(
        F.count("*").alias("customers"),
        F.sum(sales).alias("customer_sales"),
        safe_ratio(F.sum(sales) ** 2, F.sum(sales**2)).alias("effective_customers"),
    )
    is_largest = F.col("sort_position") == 1
    top_totals = (
        top_per_group(
            customers, keys, reports.gross_sales_order("customer_id"), leaders
        )
        .groupBy(*keys)
        .agg(
            F.max(F.when(is_largest, F.col("customer_id"))).alias(
                "largest_customer_id"
            ),
            F.max(sales).alias("largest_sales"),
            F.sum(sales).alias("leaders_sales"),
        )
    )
    return totals.join(top_totals, keys).select(
        *totals.columns,
        "largest_customer_id",
        safe_ratio("largest_sales", "customer_sales").alias("largest_share"),
        safe_ratio("leaders_sales", "customer_sales").alias("leaders_share"),
    )
