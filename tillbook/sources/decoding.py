"""Decode Parquet files with PyArrow when Spark's Parquet reader cannot access them directly."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.session import register_pickle_by_value
from tillbook.sources.access import FileAccess
from tillbook.sources.footers import (
    ARROW_LINE_SCHEMA,
    CORRUPT_FILE_ERRORS,
    VALIDATION_RESULT_SCHEMA,
    validate_footer,
    build_unreadable_result,
)

register_pickle_by_value(__name__)

_BATCH_ROWS = 10_000


def source_column(schema: pa.Schema) -> str:
    """Return the name of the source file column: ``object_key``, prefixed as needed to avoid a name collision."""
    name = "object_key"
    while name in map(str.lower, schema.names):
        name = f"source_{name}"
    return name


def _with_source_column(schema: pa.Schema) -> pa.Schema:
    return pa.schema(
        [
            (source_column(schema), pa.string()),
            *(field.with_nullable(True) for field in schema),
        ]
    )


_LINE_OR_VALIDATION_SCHEMA = pa.unify_schemas(
    [_with_source_column(ARROW_LINE_SCHEMA), VALIDATION_RESULT_SCHEMA]
)


def _read_record_batches(
    source: pa.NativeFile, object_key: str, columns: list[str], output_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the file's key and ``columns``, padding the remaining ``output_schema`` fields with nulls."""
    for batch in pq.ParquetFile(source).iter_batches(
        _BATCH_ROWS, columns=columns, use_threads=False
    ):
        arrays = [pa.repeat(object_key, len(batch)), *batch.select(columns).columns]
        yield pa.record_batch(
            arrays + [pa.nulls(len(batch))] * (len(output_schema) - len(arrays)),
            output_schema.names,
        ).cast(output_schema)


def _decode(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    access = FileAccess()
    for files in batches:
        for index, object_key in enumerate(files["object_key"].to_pylist()):
            with access.open(files, index) as source:
                yield from _read_record_batches(
                    source, object_key, schema.names, _with_source_column(schema)
                )


def decode_lines(files: DataFrame, schema: pa.Schema = ARROW_LINE_SCHEMA) -> DataFrame:
    """Decode files known to have the schema's columns, adding each row's file key in ``source_column``."""
    return files.mapInArrow(
        partial(_decode, schema),
        from_arrow_schema(_with_source_column(schema), prefer_timestamp_ntz=True),
    )


def _validate_and_decode_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    access = FileAccess()
    for files in batches:
        validation_results = []
        for index, object_key in enumerate(files["object_key"].to_pylist()):
            with access.open(files, index) as source:
                content = source.read_buffer()
            result = validate_footer(content)
            if result["ok"]:
                try:
                    yield from _read_record_batches(
                        pa.BufferReader(content),
                        object_key,
                        ARROW_LINE_SCHEMA.names,
                        _LINE_OR_VALIDATION_SCHEMA,
                    )
                except CORRUPT_FILE_ERRORS as error:
                    result = build_unreadable_result(error)
            validation_results.append({"object_key": object_key, **result})
        yield pa.RecordBatch.from_pylist(validation_results, _LINE_OR_VALIDATION_SCHEMA)


def validate_and_decode(files: DataFrame) -> DataFrame:
    """Read each file once and return its validation result and, if its footer is valid, its data rows.

    ``ok`` is null on data rows. Corrupt data in a file with a valid footer is only detected during decoding,
    so a rejected file may already have emitted some rows.
    """
    return files.mapInArrow(
        _validate_and_decode_batches,
        from_arrow_schema(_LINE_OR_VALIDATION_SCHEMA, prefer_timestamp_ntz=True),
    )
