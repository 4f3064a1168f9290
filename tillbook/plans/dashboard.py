"""Datasets for the dashboard visuals. The visuals contain no business logic of their own."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.predicates import NEW, REPEAT
from tillbook.functions.scalars import safe_ratio
from tillbook.operators.joins import join_on, bloom_prefilter, union_all
from tillbook.operators.ranking import top_per_group
from tillbook.operators.running import row_position, with_running
from tillbook.plans import models, reports
from tillbook.storage.workspace import checkpoint

HEADLINE_CARDS = (
    "gross_sales",
    "completed_orders",
    "average_order_value",
    "known_customers",
    "cancellation_document_rate_pct",
)
QUALITY_CARDS = (
    "curated_rows",
    "sale_rows",
    "cancellation_rows",
    "adjustment_rows",
    "missing_customer_id_rows",
    "missing_description_rows",
)
CUBE_GRAINS = {
    "month_country": ("transaction_month", "country"),
    "month": ("transaction_month",),
    "country": ("country",),
    "total": (),
}


def headline_cards(kpi_summary: DataFrame) -> DataFrame:
    """Select the metrics for the five KPI cards on the overview page."""
    return kpi_summary.select(*HEADLINE_CARDS)


def quality_cards(data_quality_summary: DataFrame) -> DataFrame:
    """Unpivot the six metrics on the data-quality page into one row per card."""
    return data_quality_summary.unpivot([], list(QUALITY_CARDS), "metric", "row_count")


def gross_sales_by(transactions: DataFrame, key: str) -> DataFrame:
    """Aggregate gross sales by ``key`` for charts, avoiding the distinct counts in the monthly and country reports."""
    return transactions.groupBy(key).agg(measures.gross_sales())


def monthly_gross_series(monthly_sales: DataFrame) -> DataFrame:
    """Return monthly gross sales, numbered chronologically. The unpartitioned window has only one row per month."""
    row_number = F.row_number().over(Window.orderBy("transaction_month")).cast("long")
    return monthly_sales.select(
        "transaction_month", row_number.alias("sort_position"), "gross_sales"
    )


def country_sales_series(country_performance: DataFrame) -> DataFrame:
    """Rank countries by gross sales."""
    sales = country_performance.select("country", "gross_sales")
    ranked = with_running(
        sales, [], reports.gross_sales_order("country"), sort_position=row_position()
    )
    return ranked.select("country", "sort_position", "gross_sales")


def top_products(product_performance: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by gross sales. Each task keeps its local top N, and only the final rows are ranked."""
    sort_order = reports.gross_sales_order("stock_code")
    top_sellers = (
        product_performance.select("stock_code", "description", "gross_sales")
        .orderBy(*sort_order)
        .limit(limit)
    )
    row_number = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return top_sellers.select(
        "stock_code", row_number.alias("sort_position"), "description", "gross_sales"
    )


def new_vs_repeat_series(customer_monthly: DataFrame) -> DataFrame:
    """Unpivot sales into two rows per month: one for new orders and one for repeat orders."""
    sales_cols = [
        F.col("new_customer_sales").alias(NEW),
        F.col("repeat_customer_sales").alias(REPEAT),
    ]
    return customer_monthly.unpivot(
        "order_month", sales_cols, "customer_order_type", "order_sales"
    )


def month_country_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate sales measures by month and country, with subtotals and a grand total.

    Distinct counts are not additive, so each grain is computed separately from the same document-level aggregate.
    """
    documents = checkpoint(
        models.aggregate_documents(transactions, "transaction_month", "country")
    )
    agg_exprs = reports.sales_measures()
    return union_all(
        documents.groupBy(*keys)
        .agg(*agg_exprs)
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in CUBE_GRAINS.items()
    )


def top_products_by_country_month(
    transactions: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products for each country and month, with their share of that group's sales.

    Ranking only needs sums, so lines are prefiltered to the top products before the expensive distinct order count.
    """
    group_keys = ["country", "transaction_month"]
    product_keys = [*group_keys, "stock_code"]
    sales = models.filter_sales(transactions)
    product_totals = checkpoint(
        sales.groupBy(*product_keys).agg(
            measures.gross_sales(), measures.quantity_sold()
        )
    )
    group_totals = product_totals.groupBy(*group_keys).agg(
        F.sum("gross_sales").alias("market_sales")
    )
    top_sellers = checkpoint(
        top_per_group(
            product_totals, group_keys, reports.gross_sales_order("stock_code"), limit
        )
    )
    order_counts = (
        bloom_prefilter(sales, top_sellers, product_keys)
        .groupBy(*product_keys)
        .agg(measures.completed_orders())
    )
    return join_on(
        join_on(top_sellers, order_counts, product_keys), group_totals, group_keys
    ).select(
        *product_keys,
        "sort_position",
        "gross_sales",
        "quantity_sold",
        "completed_orders",
        safe_ratio("gross_sales", "market_sales").alias("sales_share"),
    )
