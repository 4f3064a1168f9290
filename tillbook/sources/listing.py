"""Recursively list the Parquet files in a folder.

Spark's built-in listing skips empty files and names that start with a dot or an underscore. Every delivered
file must be either loaded or rejected, never silently skipped, so Spark tasks walk the directory tree instead.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import create_literal_df, register_pickle_by_value
from tillbook.sources.access import FileAccess
from tillbook.storage.paths import StoragePath

register_pickle_by_value(__name__)

PARQUET_SUFFIX = ".parquet"

# Repartition folders for this many levels so that one deep subtree is not listed by a single task.
_FAN_OUT_LEVELS = 2
_MAX_DRIVER_ENTRIES = 16
_ENTRY_SCHEMA = "object_key string, is_folder boolean"


def is_parquet_key() -> Column:
    """Check whether ``object_key`` ends in ``.parquet`` (case-insensitive)."""
    return F.lower("object_key").endswith(PARQUET_SUFFIX)


def try_list_parquet_files_on_driver(
    spark: SparkSession, path: str | os.PathLike
) -> dict[str, StoragePath] | None:
    """List Parquet files at or under a path by key, without a Spark job. Return None if there are too many entries."""
    root = StoragePath(spark, path)
    if root.is_file():
        return {root.uri.rpartition("/")[2]: root}
    keys = root.child_names(_MAX_DRIVER_ENTRIES + 1)
    files = {}
    for key in keys:
        if len(keys) > _MAX_DRIVER_ENTRIES:
            return None
        entry = StoragePath(spark, f"{root.uri}/{key}")
        if not entry.is_file():
            keys += [f"{key}/{name}" for name in entry.child_names(_MAX_DRIVER_ENTRIES)]
        elif key.lower().endswith(PARQUET_SUFFIX):
            files[key] = entry
    return files


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder into its children, or all files under it if ``recursive``. Files pass through unchanged."""
    file_system, base_path = FileAccess().resolve(root)
    base_path = base_path.rstrip("/") + "/"

    def iter_entries() -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if not entry["is_folder"]:
                yield entry
                continue
            for child in file_system.get_file_info(
                fs.FileSelector(base_path + entry["object_key"], recursive=recursive)
            ):
                is_folder = child.type == fs.FileType.Directory
                if child.is_file or (is_folder and not recursive):
                    yield {
                        "object_key": child.path.removeprefix(base_path),
                        "is_folder": is_folder,
                    }

    for chunk in batched(iter_entries(), 10_000):
        yield pa.RecordBatch.from_pylist(list(chunk))


def list_parquet_files(
    spark: SparkSession, folder: str | os.PathLike, name_prefix: str = ""
) -> DataFrame:
    """Recursively list the ``object_key`` and ``path`` of every Parquet file in a folder.

    If ``name_prefix`` is given, only top-level entries whose names start with it are searched.
    """
    root = StoragePath(spark, folder).uri
    num_partitions = spark.sparkContext.defaultParallelism
    entries = create_literal_df(spark, [("", True)], _ENTRY_SCHEMA)
    for level in range(_FAN_OUT_LEVELS + 1):
        expanded = entries.mapInArrow(
            partial(_expand_folders, root, level == _FAN_OUT_LEVELS), _ENTRY_SCHEMA
        )
        entries = expanded.filter(
            F.col("object_key").startswith(name_prefix)
        ).repartition(num_partitions, "object_key")
    path = F.concat(F.lit(root.rstrip("/") + "/"), "object_key")
    return entries.filter(is_parquet_key()).select("object_key", path.alias("path"))
