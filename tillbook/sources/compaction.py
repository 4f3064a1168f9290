"""Compact many small source files into one table partitioned by month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import StoreError
from tillbook.functions import measures
from tillbook.functions.scalars import month_start
from tillbook.sources.datasets import Dataset
from tillbook.storage.versions import Change, Version

LINES = "lines"
MONTHS = "months"


def _compute_monthly_totals(lines: DataFrame, **distinct_columns: Column) -> DataFrame:
    """Return each month's row count, net value, and distinct count for each of ``distinct_columns``."""
    partial_totals = lines.groupBy(
        "transaction_month",
        *(column.alias(name) for name, column in distinct_columns.items()),
    ).agg(F.count("*").alias("line_count"), F.sum("line_amount").alias("line_amount"))
    return partial_totals.groupBy("transaction_month").agg(
        F.sum("line_count").alias("row_count"),
        measures.net_recorded_value(),
        *(F.count_distinct(name).alias(name) for name in distinct_columns),
    )


def _reconcile_monthly_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the target's monthly control totals. ``intact`` is true if the row count and value match the source."""
    source_totals = _compute_monthly_totals(source, source_files=F.col("object_key"))
    target_with_file = target.withColumn("file", F.input_file_name())
    target_totals = _compute_monthly_totals(
        target_with_file, invoices=F.col("invoice"), written_files=F.col("file")
    )
    totals_match = target_totals.row_count.eqNullSafe(source_totals.row_count) & (
        target_totals.net_recorded_value == source_totals.net_recorded_value
    )
    return target_totals.join(source_totals, "transaction_month", "full").select(
        "transaction_month",
        target_totals.row_count,
        "invoices",
        target_totals.net_recorded_value,
        "source_files",
        "written_files",
        totals_match.alias("intact"),
    )


def compact_by_month(dataset: Dataset, destination: str) -> Version:
    """Overwrite the ``lines`` table with the dataset's rows and write their control totals to ``months``.

    The change commits only if every month's row count and value, read back after writing, match the source.
    """
    source = dataset.for_several_passes().traced_lines.withColumn(
        "transaction_month", month_start("invoice_timestamp")
    )
    with Change(source.sparkSession, destination) as change:
        change.create(
            LINES, source.drop("object_key"), partitioning="transaction_month"
        )
        change.create(MONTHS, _reconcile_monthly_totals(source, change.read(LINES)))
        if mismatch := change.read(MONTHS).filter(~F.col("intact")).first():
            raise StoreError(
                f"The compacted lines of {mismatch.transaction_month:%Y-%m} differ from their source."
            )
    return change
