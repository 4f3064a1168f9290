"""The line model and the order model, from which every report is derived."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import measures, predicates
from tillbook.functions.scalars import money, month_start, transaction_date

LINES_VIEW = "curated_transactions"
LINE_MODEL_VIEW = "analytics_transactions"
ORDER_MODEL_VIEW = "customer_orders"


def classify_rows(lines: DataFrame) -> DataFrame:
    """Add ``row_class``. No lines are dropped, so anomalies stay visible in the totals."""
    return lines.withColumn("row_class", predicates.row_class())


def analytics_transactions(lines: DataFrame) -> DataFrame:
    """Build the line model by adding date, month and row class. Also supports streaming DataFrames."""
    date_cols = {
        "transaction_date": transaction_date("invoice_timestamp"),
        "transaction_month": month_start("invoice_timestamp"),
    }
    return classify_rows(lines.withColumns(date_cols))


def filter_sales(lines: DataFrame) -> DataFrame:
    """Return the sale lines. The predicate uses stored columns so it can be pushed down to the Parquet scan."""
    return lines.filter(~F.col("is_cancelled") & predicates.is_billable())


def filter_known_sales(lines: DataFrame) -> DataFrame:
    """Return the sale lines of identified customers."""
    return filter_sales(lines).filter(predicates.has_customer())


def latest_date(transactions: DataFrame) -> Column:
    """Return the latest transaction date across all row classes, as a scalar subquery."""
    return transactions.agg(transaction_date(F.max("invoice_timestamp"))).scalar()


@cache
def _sign_keys() -> tuple[Column, ...]:
    return tuple(
        (F.col(column) < 0).alias(f"negative_{column}")
        for column in ("quantity", "line_amount")
    )


@cache
def _line_aggregates() -> tuple[Column, ...]:
    return (
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_amount").alias("line_amount"),
        *measures.reporting_period(
            "invoice_timestamp", "first_timestamp", "last_timestamp"
        ),
    )


def aggregate_lines(
    transactions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate lines by ``keys``, row class and sign, adding ``line_count`` and any ``extra_aggs``.

    Grouping by sign allows absolute values to be summed later. Measures return the same values on the result
    as on the original lines, but process far fewer rows.
    """
    return transactions.groupBy(*keys, "row_class", *_sign_keys()).agg(
        *_line_aggregates(), *extra_aggs
    )


def aggregate_documents(transactions: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate lines by invoice, customer and ``keys``, using each group's earliest timestamp.

    Spark replicates each row once per distinct count, so reports count documents instead of lines.
    """
    aggregated = aggregate_lines(transactions, [*keys, "invoice", "customer_id"])
    return aggregated.withColumnRenamed("first_timestamp", "invoice_timestamp")


def aggregate_product_entries(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate lines by stock code and description, with the latest timestamp and data-quality defect counts.

    Selecting the latest description requires a sort, which then runs on this small result instead of on all lines.
    """
    aggregated = aggregate_lines(
        transactions, ["stock_code", "description"], *measures.quality_defect_counts()
    )
    return aggregated.withColumnRenamed("last_timestamp", "invoice_timestamp")


def unpivot_distinct_measures(
    transactions: DataFrame, keys: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Unpivot the non-null inputs of the named distinct counts into rows of ``keys``, ``measure`` and ``value``."""
    value_cols = [measures.counted_value(measure).alias(measure) for measure in counts]
    return transactions.unpivot(list(keys), value_cols, "measure", "value").filter(
        F.col("value").isNotNull()
    )


def lines_to_orders(known_sales: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and invoice. Each order is assigned to the month of its earliest line."""
    order_timestamp = F.min("invoice_timestamp")
    return known_sales.groupBy("customer_id", "invoice").agg(
        order_timestamp.alias("order_timestamp"),
        month_start(order_timestamp).alias("order_month"),
        measures.money_total().alias("order_value"),
    )


def known_orders(transactions: DataFrame) -> DataFrame:
    """Return the orders of identified customers, without sequence numbers."""
    return lines_to_orders(filter_known_sales(transactions))


def documents_to_orders(documents: DataFrame) -> DataFrame:
    """Compute ``known_orders`` from an existing ``aggregate_documents`` result."""
    return lines_to_orders(
        documents.filter(predicates.is_sale() & predicates.has_customer())
    )


def number_customer_orders(orders: DataFrame) -> DataFrame:
    """Number each customer's orders from 1, sorted by timestamp and then lexicographically by invoice.

    Orders are numbered within each day, then offset by the order count of earlier days. This limits skew from
    high-volume customers: a window partition holds only one day's orders, or one row per day.
    """
    dated_orders = orders.withColumn("_day", transaction_date("order_timestamp"))
    daily_counts = dated_orders.groupBy("customer_id", "_day").count()
    prior_order_count = F.sum("count").over(
        Window.partitionBy("customer_id").orderBy("_day")
    ) - F.col("count")
    daily_row_number = F.row_number().over(
        Window.partitionBy("customer_id", "_day").orderBy("order_timestamp", "invoice")
    )
    with_offsets = dated_orders.join(
        daily_counts.select("customer_id", "_day", prior_order_count.alias("_earlier")),
        ["customer_id", "_day"],
    )
    return with_offsets.select(
        *orders.columns,
        (F.col("_earlier") + daily_row_number).alias("customer_order_number"),
    )


def label_new_repeat(numbered_orders: DataFrame) -> DataFrame:
    """Label a customer's first order in the loaded data as new, and all later ones as repeat."""
    order_type = F.when(F.col("customer_order_number") == 1, predicates.NEW).otherwise(
        predicates.REPEAT
    )
    return numbered_orders.withColumn("customer_order_type", order_type)


def customer_orders(transactions: DataFrame) -> DataFrame:
    """Build the order model: each identified customer's orders, numbered and labelled new or repeat."""
    return label_new_repeat(number_customer_orders(known_orders(transactions)))


def customer_months(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer and month, including the count and sales attributable to their first order.

    Separating new from repeat only requires each customer's first order, so orders are not numbered. Each window
    partition has one row per calendar month, regardless of the customer's order count.
    """
    monthly_totals = orders.groupBy("customer_id", "order_month").agg(
        F.count("*").alias("orders"),
        measures.money_total("order_value").alias("sales"),
        measures.first_order()["order_value"].alias("opening_value"),
    )
    with_cohort = monthly_totals.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    is_cohort_month = F.col("order_month") == F.col("cohort_month")
    new_order_cols = {
        "new_orders": is_cohort_month.cast("long"),
        "new_sales": money(F.when(is_cohort_month, F.col("opening_value"))),
    }
    return with_cohort.withColumns(new_order_cols).drop("opening_value")


def register_models(lines: DataFrame) -> None:
    """Create or replace temporary SQL views for the lines and both models.

    The views are evaluated lazily, and a query's customer filters are pushed down to the scan.
    """
    transactions = analytics_transactions(lines)
    lines.createOrReplaceTempView(LINES_VIEW)
    transactions.createOrReplaceTempView(LINE_MODEL_VIEW)
    customer_orders(transactions).createOrReplaceTempView(ORDER_MODEL_VIEW)


def query_models(lines: DataFrame, query: str) -> DataFrame:
    """Register the three views and run a Spark SQL query against them."""
    register_models(lines)
    return lines.sparkSession.sql(query)
