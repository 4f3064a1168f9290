"""Product analyses: ABC classification, description history and stock code linkage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.scalars import month_start, safe_ratio
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import join_on
from tillbook.operators.partitioning import estimate_task_count
from tillbook.operators.running import (
    row_position,
    running_max,
    running_sum,
    with_running,
)
from tillbook.plans import models, reports
from tillbook.storage.workspace import checkpoint

# Exclusive upper bounds for classes A and B, applied to the cumulative sales share of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def product_abc_classes(transactions: DataFrame) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative sales share."""
    sales = (
        models.filter_sales(transactions)
        .groupBy("stock_code")
        .agg(measures.gross_sales())
    )
    products = checkpoint(sales.filter(F.col("gross_sales") > 0))
    total = products.agg(F.sum("gross_sales")).scalar()
    ranked = with_running(
        products,
        [],
        reports.gross_sales_order("stock_code"),
        sort_position=row_position(),
        cumulative_sales=running_sum("gross_sales"),
    )
    preceding = (F.col("cumulative_sales") - F.col("gross_sales")) * 100
    abc_class = (
        F.when(preceding < total * CLASS_A_PERCENT, "A")
        .when(preceding < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumns(
        {
            "cumulative_share": safe_ratio("cumulative_sales", total),
            "abc_class": abc_class,
        }
    )


def _monthly_description_changes(transactions: DataFrame) -> DataFrame:
    """Return each product's first non-null description per month and any later changes within that month."""
    partition_keys = ["stock_code", "month"]
    descriptions = transactions.filter(F.col("description").isNotNull()).select(
        "stock_code",
        month_start("invoice_timestamp").alias("month"),
        "invoice_timestamp",
        "description",
    )
    with_previous = (
        descriptions.repartition(estimate_task_count(transactions), *partition_keys)
        .groupBy(*partition_keys, F.col("invoice_timestamp").alias("valid_from"))
        .agg(F.max("description").alias("description"))
        .withColumn(
            "previous",
            F.lag("description").over(
                Window.partitionBy(*partition_keys).orderBy("valid_from")
            ),
        )
    )
    return with_previous.filter(
        ~F.col("description").eqNullSafe(F.col("previous"))
    ).drop("month", "previous")


def _description_changes(transactions: DataFrame) -> DataFrame:
    """Detect description changes per product, breaking timestamp ties with the maximum description.

    Most rows are consecutive duplicates, so deduplicate within each month before scanning the full history.
    """
    monthly_changes = checkpoint(_monthly_description_changes(transactions))
    previous = running_max(F.struct("valid_from", "description"), include_current=False)
    with_previous = with_running(
        monthly_changes, ["stock_code"], ["valid_from"], previous=previous
    )
    return with_previous.filter(
        ~F.col("description").eqNullSafe(F.col("previous.description"))
    ).drop("previous")


def description_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of descriptions, as the product report would have shown them."""
    changes = checkpoint(_description_changes(transactions))
    periods = with_running(
        changes, ["stock_code"], ["valid_from"], period_number=row_position()
    )
    period_ends = periods.selectExpr(
        "stock_code", "period_number - 1 AS period_number", "valid_from AS valid_to"
    )
    return periods.join(period_ends, ["stock_code", "period_number"], "left").select(
        "stock_code", "period_number", "description", "valid_from", "valid_to"
    )


def linked_stock_codes(transactions: DataFrame) -> DataFrame:
    """Group stock codes linked directly or transitively by shared descriptions on sale lines."""
    name = F.nullif(F.trim("description"), F.lit("")).alias("name")
    listings = checkpoint(
        models.filter_sales(transactions)
        .groupBy("stock_code", name)
        .agg(measures.gross_sales())
    )
    named_listings = listings.dropna(subset="name")
    # Linking to the minimum stock code per name connects all codes with that name using one edge per code.
    min_codes = named_listings.groupBy("name").agg(F.min("stock_code").alias("target"))
    edges = join_on(named_listings, min_codes, ["name"]).select(
        F.col("stock_code").alias("source"), "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "stock_code")

    codes = (
        listings.groupBy("stock_code")
        .agg(F.sum("gross_sales").alias("gross_sales"))
        .join(components, "stock_code", "left")
        .withColumn("group_code", F.coalesce("component", "stock_code"))
    )
    group_totals = codes.groupBy("group_code").agg(
        F.count("*").alias("group_size"),
        F.sum("gross_sales").alias("group_gross_sales"),
    )
    return join_on(
        codes.select("stock_code", "group_code"), group_totals, ["group_code"]
    )
