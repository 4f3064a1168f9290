"""Analysis jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analysis import (
    baskets,
    cancellations,
    customers,
    estimates,
    products,
    trends,
    variance,
)
from tillbook.plans.models import known_orders
from tillbook.sources.tables import read_deliveries, read_history
from tillbook.storage.workspace import resolve_output_folder


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily sales, rolling 7-day sales and 30-day active customers."""
    return trends.daily_sales_trend(read_history(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth by country."""
    return trends.monthly_growth(read_history(spark, data_dir))


def sales_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly sales variance into volume, price, and gained and lost products."""
    return variance.sales_variance_bridge(read_history(spark, data_dir))


def kpis_by_delivery_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative KPIs as of each delivery date."""
    return trends.kpis_by_delivery_date(
        read_history(spark, data_dir), read_deliveries(spark, data_dir)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each identified customer on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm_scores(read_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and sales by monthly acquisition cohort."""
    return customers.cohort_retention(known_orders(read_history(spark, data_dir)))


def customer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed customers by month."""
    return customers.customer_lifecycle_monthly(
        known_orders(read_history(spark, data_dir))
    )


def repeat_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order intervals for each repeat customer and flag those overdue to reorder."""
    return customers.repeat_order_gaps(read_history(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of monthly sales among the top customers."""
    return customers.customer_concentration(read_history(spark, data_dir))


def match_cancellations_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each cancellation line to the latest sale for the same customer and product."""
    return cancellations.match_cancellations_to_sales(read_history(spark, data_dir))


def returns_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's sales that was later cancelled."""
    return cancellations.returns_by_sale_month(read_history(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes by cumulative share."""
    return products.product_abc_classes(read_history(spark, data_dir))


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of product descriptions."""
    return products.description_history(read_history(spark, data_dir))


def linked_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes linked by shared descriptions and sum each group's sales."""
    return products.linked_stock_codes(read_history(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift."""
    return baskets.products_bought_together(read_history(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine orders for frequent itemsets of two to four products."""
    return baskets.frequent_product_sets(read_history(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return baskets.product_copurchase_rank(read_history(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sales and approximate distinct order and customer counts per product."""
    return estimates.approx_product_reach(read_history(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value by country."""
    return estimates.approx_order_value_quantiles(read_history(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in sale lines without counting every product."""
    return estimates.approx_frequent_products(read_history(spark, data_dir))


def approx_customer_reach_rollup(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Store monthly sketches and roll them up into approximate order and customer counts."""
    stored = estimates.store_monthly_reach(
        read_history(spark, data_dir),
        resolve_output_folder(spark, destination, "reach"),
    )
    return estimates.roll_up_reach(stored.read(estimates.MONTHLY_REACH))
