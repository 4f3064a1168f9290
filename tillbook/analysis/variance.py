"""Month-over-month sales variance analysis by volume, price and product assortment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.measures import money_total
from tillbook.functions.scalars import money
from tillbook.plans import models


def _with_previous_month(transactions: DataFrame) -> DataFrame:
    """Return current and previous-month units and sales per product and month; null for months without sales."""
    sales = models.filter_sales(transactions)
    monthly = sales.groupBy("stock_code", "transaction_month").agg(
        measures.quantity_sold(), measures.gross_sales()
    )
    is_current_month = F.col("lag") == 0
    return (
        monthly.withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(
            "stock_code",
            F.add_months("transaction_month", F.col("lag")).alias("transaction_month"),
        )
        .agg(
            F.sum(F.when(is_current_month, F.col("quantity_sold"))).alias("units"),
            F.sum(F.when(is_current_month, F.col("gross_sales"))).alias("sales"),
            F.sum(F.when(~is_current_month, F.col("quantity_sold"))).alias(
                "previous_units"
            ),
            F.sum(F.when(~is_current_month, F.col("gross_sales"))).alias(
                "previous_sales"
            ),
        )
    )


def sales_variance_bridge(transactions: DataFrame) -> DataFrame:
    """Build a month-over-month variance bridge for each month with sales. The components reconcile exactly:

        previous_sales + volume_effect + price_effect + gained_product_sales - lost_product_sales = gross_sales

    For a product sold in both months, the volume effect is its change in units at the previous average price,
    and the price effect is the residual. Products sold in only one of the two months count as gained or lost.
    """
    units = F.col("units")
    previous_units = F.col("previous_units")
    previous_sales = F.col("previous_sales")
    volume_effect = money(previous_sales * (units - previous_units) / previous_units)
    return (
        _with_previous_month(transactions)
        .groupBy("transaction_month")
        .agg(
            money_total(previous_sales).alias("previous_sales"),
            money_total(volume_effect).alias("volume_effect"),
            money_total(F.col("sales") - previous_sales - volume_effect).alias(
                "price_effect"
            ),
            money_total("sales", previous_units.isNull()).alias("gained_product_sales"),
            money_total(previous_sales, units.isNull()).alias("lost_product_sales"),
            money_total("sales").alias("gross_sales"),
            F.count(units).alias("products_sold"),
        )
        .filter(F.col("products_sold") > 0)
    )
