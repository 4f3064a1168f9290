"""Match cancellations to sales, since cancellation lines do not reference the original order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import money_total
from tillbook.functions.scalars import (
    absolute_value,
    month_start,
    safe_ratio,
    transaction_date,
)
from tillbook.operators.asof import asof_join
from tillbook.operators.joins import union_all
from tillbook.plans import models


def match_cancellations_to_sales(transactions: DataFrame) -> DataFrame:
    """As-of join each cancellation line to the customer's latest sale of that product, keeping unmatched lines."""
    join_keys = ["customer_id", "stock_code"]
    output_columns = [
        "invoice",
        "stock_code",
        "customer_id",
        "invoice_timestamp",
        "quantity",
        "line_amount",
    ]
    cancellations = transactions.filter("is_cancelled").select(*output_columns)
    sales = models.filter_known_sales(transactions).select(
        *join_keys, "invoice_timestamp", "invoice"
    )
    days_since_sale = F.datediff(
        transaction_date("invoice_timestamp"),
        transaction_date("sale.invoice_timestamp"),
    )
    return asof_join(
        cancellations, sales, join_keys, "invoice_timestamp", "sale"
    ).select(
        *output_columns,
        F.col("sale.invoice").alias("sale_invoice"),
        F.col("sale.invoice_timestamp").alias("sale_timestamp"),
        days_since_sale.alias("days_after"),
    )


def returns_by_sale_month(transactions: DataFrame) -> DataFrame:
    """Compute the cancelled value and return rate by month of the original sale.

    The monthly report books cancellations in the month they are entered, which shifts peak-season returns into
    the following month. This function attributes them to the sale month instead. ``returned_later`` is the portion
    entered in a later month. Unmatched cancellations are reported in their own month as ``untraced_value``.
    """
    sales = models.filter_sales(transactions).select(
        F.col("transaction_month").alias("sale_month"), "line_amount"
    )
    cancellations = match_cancellations_to_sales(transactions).select(
        month_start(F.coalesce("sale_timestamp", "invoice_timestamp")).alias(
            "sale_month"
        ),
        month_start("invoice_timestamp").alias("entered_month"),
        F.col("sale_invoice").isNotNull().alias("traced"),
        absolute_value("line_amount").alias("cancelled"),
    )
    by_sale_month = union_all([sales, cancellations]).groupBy("sale_month")
    return by_sale_month.agg(
        money_total().alias("gross_sales"),
        money_total("cancelled", F.col("traced")).alias("returned_value"),
        money_total("cancelled", F.col("entered_month") > F.col("sale_month")).alias(
            "returned_later"
        ),
        money_total("cancelled", ~F.col("traced")).alias("untraced_value"),
    ).withColumn("return_rate", safe_ratio("returned_value", "gross_sales"))
