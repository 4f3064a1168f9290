"""Approximate aggregations for very large inputs. Sketches merge across tasks, so distinct values are not shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.operators.joins import lookup_join
from tillbook.plans import models
from tillbook.storage.versions import Change, Version
from tillbook.storage.workspace import checkpoint

MONTHLY_REACH = "monthly_reach"

# Base-2 logarithms of the HyperLogLog register counts, for standard errors of about 1.6% and 0.4%.
PRODUCT_PRECISION = 12
PERIOD_PRECISION = 16

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _reach_sketches(precision: int) -> list[Column]:
    """Build HLL sketches of invoices and customers. Values are hashed first because sketches ignore empty strings."""
    return [
        F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision
        ).alias(name)
        for name, column in (("orders", "invoice"), ("customers", "customer_id"))
    ]


def _reach_estimates() -> list[Column]:
    return [
        F.hll_sketch_estimate(name).alias(f"approx_{name}")
        for name in ("orders", "customers")
    ]


def approx_product_reach(transactions: DataFrame) -> DataFrame:
    """Return exact gross sales and approximate distinct order and customer counts per product."""
    by_product = models.filter_sales(transactions).groupBy("stock_code")
    product_sketches = by_product.agg(
        measures.gross_sales(), *_reach_sketches(PRODUCT_PRECISION)
    )
    return product_sketches.select("stock_code", "gross_sales", *_reach_estimates())


def store_monthly_reach(transactions: DataFrame, destination: str) -> Version:
    """Write one bounded-size summary per month, with gross sales and HLL sketches of orders and customers."""
    by_month = models.filter_sales(transactions).groupBy("transaction_month")
    with Change(transactions.sparkSession, destination) as change:
        change.create(
            MONTHLY_REACH,
            by_month.agg(measures.gross_sales(), *_reach_sketches(PERIOD_PRECISION)),
        )
    return change


def roll_up_reach(monthly_reach: DataFrame) -> DataFrame:
    """Roll up monthly summaries into sales and approximate distinct counts by month, quarter, year and all time."""
    labels = [
        F.date_format("transaction_month", pattern)
        for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    ]
    periods = monthly_reach.withColumn(
        "period_label", F.explode(F.array(*labels, F.lit("all")))
    )
    merged_sketches = periods.groupBy("period_label").agg(
        F.sum("gross_sales").alias("gross_sales"),
        F.hll_union_agg("orders").alias("orders"),
        F.hll_union_agg("customers").alias("customers"),
    )
    return merged_sketches.select("period_label", "gross_sales", *_reach_estimates())


def approx_order_value_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per country, since outliers distort the mean."""
    sales = models.filter_sales(transactions)
    orders = checkpoint(
        sales.groupBy("country", "invoice").agg(measures.gross_sales()).drop("invoice")
    )
    order_value = F.col("gross_sales").cast("double")
    estimates = orders.groupBy("country").agg(
        F.percentile_approx(
            order_value, list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates")
    )
    # The sketch stores doubles, so map each estimate back to its exact decimal amount.
    quantile_columns = [
        F.max(
            F.when(order_value == F.col("estimates")[index], F.col("gross_sales"))
        ).alias(name)
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    ]
    by_country = lookup_join(orders, estimates, ["country"]).groupBy("country")
    return by_country.agg(F.count("*").alias("completed_orders"), *quantile_columns)


def approx_frequent_products(
    transactions: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Return all products on at least ``1 / inverse_support`` of sale lines, and none below half that threshold.

    Sketch size depends on ``inverse_support``, not on product cardinality. The count error is at most 1/8 of the
    threshold, so filtering at 3/4 of the threshold separates the two cases with a safety margin.
    """
    top_k = F.expr(
        f"approx_top_k(stock_code, {2 * inverse_support}, {20 * inverse_support})"
    )
    summary = models.filter_sales(transactions).agg(
        top_k.alias("leaders"), F.count("*").alias("total_sale_rows")
    )
    products = summary.select(
        F.inline("leaders").alias("stock_code", "approx_sale_rows"), "total_sale_rows"
    )
    return products.filter(
        F.col("approx_sale_rows") >= F.col("total_sale_rows") * (0.75 / inverse_support)
    )
