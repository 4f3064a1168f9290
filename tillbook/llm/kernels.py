"""Helpers for running vectorized kernels on Spark partitions in size-bounded slices of rows."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.storage.paths import StoragePath
from tillbook.storage.workspace import new_folder_path

# Target slice size, in text bytes or list elements. Intermediate arrays of this size fit in the CPU cache.
SLICE_SIZE = 1 << 18
# Fixed overhead added to each row's size, which caps the number of rows per slice.
_ROW_SIZE = 64

_PACKAGE = Path(__file__).resolve().parents[1]
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless the application already has it as an archive."""
    archive_name = f"{_PACKAGE.name}-tasks.zip"
    with _SHIP_LOCK:
        if not _PACKAGE.is_dir() or any(
            file.endswith(archive_name) for file in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        staging_dir = new_folder_path(spark, "library")
        archive_path = StoragePath(spark, f"{staging_dir}/{archive_name}")
        archive_path.create(buffer.getvalue())
        StoragePath(spark, staging_dir).remove_at_exit()
        spark.sparkContext.addPyFile(archive_path.uri)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def flatten_bytes(values: pa.Array) -> np.ndarray:
    """Return the buffer offsets of a string, binary or list array: each row's start, then the last row's end."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def joined_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's concatenated bytes, and the row offsets."""
    offsets = flatten_bytes(values)
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and row offsets. Inverse of ``joined_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at the given row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(*columns: pa.Array) -> Iterator[slice]:
    """Split the rows into contiguous slices of about ``SLICE_SIZE``. An oversized row ends its slice."""
    sizes = sum(np.diff(flatten_bytes(column)) for column in columns) + _ROW_SIZE
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_SIZE, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Callable[..., Sequence],
    output_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to slices of the inputs and add its output columns, replacing any with the same names.

    Only the input columns are serialized to Python. The UDF is marked nondeterministic because Spark would
    otherwise re-evaluate it for every filter on its result.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(*columns):
                results = kernel(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    temp_column = f"outputs_{uuid.uuid4().hex}"
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_df = df.withColumn(
        temp_column, apply_kernel.asNondeterministic()(input_struct)
    )
    return result_df.withColumns(
        {name: F.col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)
