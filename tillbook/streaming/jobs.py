"""Structured Streaming jobs over the tables in a data folder.

Each job processes all available files, stops, and returns its stored result. When rerun with the same
``destination``, it resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental import orders
from tillbook.incremental.loads import HISTORY_LOAD, Merge, apply_load
from tillbook.incremental.totals import COUNTRY_TOTALS
from tillbook.plans.models import analytics_transactions
from tillbook.plans.reports import report_row_counts
from tillbook.publishing.publication import read_report_tables
from tillbook.sources import tables
from tillbook.sources.objects import parquet_objects
from tillbook.storage.versions import Version
from tillbook.storage.workspace import resolve_output_folder
from tillbook.streaming import cancellations, daily, files, refresh, resends
from tillbook.streaming.sinks import append_to_folder, await_all, merge_into_tables


def _stream_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics_transactions(tables.stream_table(spark, data_dir, tables.BATCHES))


def _stream_pruned_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the widest column for jobs that do not need it, since micro-batches are read without column pruning."""
    return _stream_batch_lines(spark, data_dir).drop("description")


def _merge_available_batches(
    stream_df: DataFrame, merge: Merge, destination: str | None
) -> Version:
    folder = resolve_output_folder(stream_df.sparkSession, destination, "stream")
    await_all(merge_into_tables(stream_df, merge, folder))
    return Version(stream_df.sparkSession, folder)


def stream_classify_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Classify incoming lines and append each to the line model exactly once."""
    folder = resolve_output_folder(spark, destination, "stream")
    classified_df = _stream_batch_lines(spark, data_dir)
    await_all(append_to_folder(classified_df, folder))
    return spark.read.schema(classified_df.schema).parquet(folder)


def stream_country_performance(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally update the country performance report, with exact order and customer counts."""
    return COUNTRY_TOTALS.read(
        _merge_available_batches(
            _stream_pruned_batch_lines(spark, data_dir),
            COUNTRY_TOTALS.merge,
            destination,
        )
    )


def stream_daily_sales_late_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Aggregate daily sales, with separate totals for lines that arrive more than a week late."""
    folder = resolve_output_folder(spark, destination, "stream")
    await_all(*daily.start_daily_sales(_stream_batch_lines(spark, data_dir), folder))
    return Version(spark, folder).read(daily.DAILY_SALES)


def stream_customer_new_repeat(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Track each customer's new and repeat sales, reclassifying orders when an earlier one arrives late."""
    version = _merge_available_batches(
        _stream_pruned_batch_lines(spark, data_dir),
        orders.merge_customer_split,
        destination,
    )
    return orders.CUSTOMER_SPLIT.read(version)


def stream_drop_resent_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Deduplicate lines across deliveries, keeping each line's earliest delivery."""
    deliveries_df = tables.stream_table(spark, data_dir, tables.BATCHES)
    return _merge_available_batches(
        deliveries_df, resends.keep_first_deliveries, destination
    ).read(resends.DEDUPLICATED_LINES)


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Flag sales where the same customer cancels the same product within a week."""
    version = _merge_available_batches(
        _stream_pruned_batch_lines(spark, data_dir),
        cancellations.record_quick_cancellations,
        destination,
    )
    return version.read(cancellations.MATCHES)


def stream_store_files(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Validate each new file in the bucket and update the data-quality totals from the valid ones."""
    objects_df = parquet_objects(tables.stream_table(spark, data_dir, tables.OBJECTS))
    return files.get_ingestion_status(
        _merge_available_batches(objects_df, files.take_in_files, destination)
    )


def stream_audited_publication(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish reports from the historical data, then a new reconciled version for each micro-batch."""
    folder = resolve_output_folder(spark, destination, "publication")
    apply_load(
        refresh.republish, tables.read_history(spark, data_dir), folder, HISTORY_LOAD
    )
    return report_row_counts(
        read_report_tables(
            _merge_available_batches(
                _stream_batch_lines(spark, data_dir), refresh.republish, folder
            )
        )
    )
