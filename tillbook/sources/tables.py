"""Source tables in a data folder. Each is a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.models import analytics_transactions
from tillbook.schema import DELIVERY_SCHEMA, LINE_SCHEMA, OBJECT_SCHEMA
from tillbook.sources.datasets import scan_table, stream_files, union_batches
from tillbook.sources.objects import restore_objects

HISTORY = "curated_transactions"
ARCHIVE = "archive_transactions"
BATCHES = "batch_lines"
RESTATEMENTS = "restated_lines"
OBJECTS = "store_objects"

SCHEMAS = {
    HISTORY: LINE_SCHEMA,
    ARCHIVE: LINE_SCHEMA,
    BATCHES: DELIVERY_SCHEMA,
    RESTATEMENTS: DELIVERY_SCHEMA,
    OBJECTS: OBJECT_SCHEMA,
}

# Bucket folder containing deliveries that are ready for reporting.
CURATED_FOLDER = "curated"

# Micro-batch size limit per cluster core, so a stream processes its initial backlog incrementally.
STREAM_BYTES_PER_CORE = 256 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, validating each file."""
    return scan_table(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and new files with its declared schema."""
    max_bytes_per_trigger = (
        STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return stream_files(
        spark,
        table_path(data_dir, name),
        SCHEMAS[name],
        maxBytesPerTrigger=max_bytes_per_trigger,
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical lines and apply the ``analytics_transactions`` model."""
    return analytics_transactions(read_table(spark, data_dir, HISTORY))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batches delivered after the historical load and apply the ``analytics_transactions`` model."""
    return analytics_transactions(read_table(spark, data_dir, BATCHES))


def read_lines_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the historical lines and all subsequent batches."""
    return union_batches(
        read_table(spark, data_dir, name) for name in (HISTORY, BATCHES)
    )


def restore_curated_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the bucket's curated folder as files, and return its location."""
    bucket = restore_objects(read_table(spark, data_dir, OBJECTS), f"{CURATED_FOLDER}/")
    return f"{bucket}/{CURATED_FOLDER}"
