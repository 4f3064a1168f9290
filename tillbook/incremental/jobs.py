"""Idempotent jobs that incrementally update stored results from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental import orders, restatements
from tillbook.incremental.loads import (
    HISTORY_LOAD,
    Merge,
    apply_load,
    apply_monthly_loads,
)
from tillbook.incremental.totals import MONTHLY_TOTALS, PRODUCT_TOTALS
from tillbook.plans.models import analytics_transactions
from tillbook.sources import tables
from tillbook.storage.versions import Version
from tillbook.storage.workspace import resolve_output_folder


def _merge_pending_loads(
    merge: Merge, spark: SparkSession, data_dir: str, destination: str | None
) -> Version:
    output_dir = resolve_output_folder(spark, destination, "merged")
    apply_load(merge, tables.read_history(spark, data_dir), output_dir, HISTORY_LOAD)
    return apply_monthly_loads(
        merge, tables.read_deliveries(spark, data_dir), output_dir
    )


def merge_monthly_sales(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the monthly report from historical data, then merge each month's deliveries into it."""
    return MONTHLY_TOTALS.read(
        _merge_pending_loads(MONTHLY_TOTALS.merge, spark, data_dir, destination)
    )


def merge_product_performance(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the product report from historical data, then merge each month's deliveries into it."""
    return PRODUCT_TOTALS.read(
        _merge_pending_loads(PRODUCT_TOTALS.merge, spark, data_dir, destination)
    )


def merge_customer_orders(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the historical order model, merge monthly deliveries, and return orders with their change type."""
    current = _merge_pending_loads(
        orders.merge_customer_orders, spark, data_dir, destination
    )
    original = Version(spark, current.root, number=1)
    return orders.with_change_type(
        orders.ORDER_MODEL.read(current), orders.ORDER_MODEL.read(original)
    )


def backfill_customer_monthly(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the customer report from historical data, then backfill the older archive and restate the report."""
    output_dir = resolve_output_folder(spark, destination, "backfill")
    archive = analytics_transactions(tables.read_table(spark, data_dir, tables.ARCHIVE))
    apply_load(
        orders.restate_customer_monthly,
        tables.read_history(spark, data_dir),
        output_dir,
        HISTORY_LOAD,
    )
    return apply_load(
        orders.restate_customer_monthly, archive, output_dir, "archive"
    ).read(orders.CUSTOMER_REPORT)


def replace_restated_batches(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Store the delivered batches and replace those that have been restated."""
    output_dir = resolve_output_folder(spark, destination, "batches")
    apply_monthly_loads(
        restatements.store_batches,
        tables.read_table(spark, data_dir, tables.BATCHES),
        output_dir,
    )
    restated = tables.read_table(spark, data_dir, tables.RESTATEMENTS)
    return restatements.apply_restatements(restated, output_dir).read(
        restatements.BATCH_LINES
    )
