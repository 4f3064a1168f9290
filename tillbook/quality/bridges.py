"""Reconciliation bridges that explain expected differences in totals between reports of different grain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.predicates import has_customer, is_adjustment
from tillbook.plans import models


def build_product_net_bridge(transactions: DataFrame) -> DataFrame:
    """Return adjustment-only stock codes, which count toward the KPI net value but are not in the product report."""
    products = (
        models.aggregate_product_entries(transactions)
        .groupBy("stock_code")
        .agg(
            measures.latest_description(),
            F.sum("line_count").alias("adjustment_rows"),
            F.sum("quantity").alias("net_quantity"),
            measures.net_recorded_value(),
            F.bool_and(is_adjustment()).alias("never_traded"),
        )
    )
    return products.filter("never_traded").drop("never_traded")


def build_monthly_grain_bridge(transactions: DataFrame) -> DataFrame:
    """Reconcile each month's gross sales with its sales in the customer report.

    The customer report excludes anonymous sales and attributes each whole order to the month of its first line.
    """
    customer_invoice = F.when(has_customer(), F.col("invoice")).alias("invoice")
    monthly_order_sales = (
        models.filter_sales(transactions)
        .groupBy("customer_id", customer_invoice, "transaction_month")
        .agg(F.sum("line_amount").alias("line_amount"))
    )
    order_month = F.when(
        has_customer(),
        F.min("transaction_month").over(Window.partitionBy("customer_id", "invoice")),
    )
    sales_by_month_pair = (
        monthly_order_sales.withColumn("order_month", order_month)
        .groupBy("transaction_month", "order_month")
        .agg(F.sum("line_amount").alias("line_amount"))
    )

    # Emit each amount under its transaction month and, if different, under its order month.
    report_months = F.array_distinct(
        F.array_compact(F.array("transaction_month", "order_month"))
    )
    is_transaction_month = F.col("report_month") == F.col("transaction_month")
    is_order_month = F.col("report_month") == F.col("order_month")
    return (
        sales_by_month_pair.withColumn("report_month", F.explode(report_months))
        .groupBy("report_month")
        .agg(
            measures.money_total(where=is_transaction_month).alias("gross_sales"),
            measures.money_total(where=F.col("order_month").isNull()).alias(
                "anonymous_sales"
            ),
            measures.money_total(where=is_transaction_month & ~is_order_month).alias(
                "moved_out"
            ),
            measures.money_total(where=is_order_month & ~is_transaction_month).alias(
                "moved_in"
            ),
            measures.money_total(where=is_order_month).alias("customer_sales"),
        )
    )
