"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import StoreError
from tillbook.session import run_concurrently, setting
from tillbook.storage.paths import StoragePath, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default, Parquet buffers 100 rows before checking the page size, and a single row here can be megabytes.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        context.setCheckpointDir(
            configured_folder or _get_local_temp_folder(context.master)
        )
    return context.getCheckpointDir()


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise StoreError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="tillbook-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, destination: str | None, prefix: str
) -> str:
    """Return ``destination`` if given, or a new folder path for a one-off run."""
    return destination or new_folder_path(spark, prefix)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame once so that multiple consumers do not recompute its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_all(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint several independent DataFrames concurrently."""
    spark = frames[0].sparkSession
    get_shared_folder(spark)
    return run_concurrently(spark, checkpoint, frames)


def write_table(frame: DataFrame, folder: str) -> DataFrame:
    """Write a new Parquet table and read it back. Shuffle files from the write are cleaned up immediately."""
    spark = frame.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.options(**_TABLE_OPTIONS).parquet(folder)
    return spark.read.schema(frame.schema).parquet(escape_glob(folder))


def checkpoint_as_table(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as Parquet so that the optimizer uses its actual size instead of an estimate.

    Iterative self-joins need this because inherited size estimates would be squared on every iteration.
    The table is deleted when the application ends.
    """
    folder = new_folder_path(frame.sparkSession, "table")
    materialized = write_table(frame, folder)
    StoragePath(frame.sparkSession, folder).remove_at_exit()
    return materialized


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``checkpoint_as_table`` whose tables are deleted when the context exits."""
    folder = new_folder_path(spark, "scratch")
    try:
        yield lambda frame: write_table(frame, f"{folder}/{uuid.uuid4().hex}")
    finally:
        StoragePath(spark, folder).remove()
