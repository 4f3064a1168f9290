"""Validate each file's Parquet footer against a declared schema.

Spark does not enforce a read schema: a missing column reads as nulls, and column order and nullability are
ignored. Footers are therefore validated on the executors before any rows are accepted.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tillbook.schema import LINE_SCHEMA
from tillbook.session import register_pickle_by_value
from tillbook.sources.access import FileAccess

register_pickle_by_value(__name__)

ARROW_LINE_SCHEMA = to_arrow_schema(LINE_SCHEMA)

# Values of a validation result's problem field. Only the first that applies is reported.
UNREADABLE = "unreadable"
COLUMNS = "columns"
ORDER = "order"
TYPES = "types"
NULLABILITY = "nullability"

VALIDATION_RESULT_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "ok": pa.bool_(),
        "problem": pa.string(),
        "row_count": pa.int64(),
        "found": pa.string(),
        "codecs": pa.list_(pa.string()),
        "may_lack_values": pa.bool_(),
    }
)

CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, UnicodeDecodeError)

# A Parquet file ends with its footer, the footer's length in four bytes, and four magic bytes.
_TRAILER_BYTES = 8


class SchemaContract(NamedTuple):
    """The required file schema. Extra columns and column order are ignored unless ``exact`` is set."""

    schema: pa.Schema
    exact: bool


LINE_CONTRACT = SchemaContract(ARROW_LINE_SCHEMA, exact=True)


class _StoredColumn(NamedTuple):
    name: str
    type: str
    required: bool

    def __str__(self) -> str:
        return f"{self.name} {self.type}{' not null' if self.required else ''}"


def _stored_type(data_type: pa.DataType) -> str:
    """Return a normalized storage type name, ignoring in-memory Arrow variants that writers record in metadata."""
    if pa.types.is_dictionary(data_type):
        return _stored_type(data_type.value_type)
    if pa.types.is_large_string(data_type) or pa.types.is_string_view(data_type):
        return "string"
    if pa.types.is_decimal(data_type):
        return f"decimal({data_type.precision},{data_type.scale})"
    return str(data_type)


def _stored_columns(schema: pa.Schema) -> list[_StoredColumn]:
    return [
        _StoredColumn(field.name, _stored_type(field.type), not field.nullable)
        for field in schema
    ]


def describe_schema(schema: pa.Schema = ARROW_LINE_SCHEMA) -> str:
    """Format a schema as a single line. Defaults to the required file schema."""
    return ", ".join(map(str, _stored_columns(schema)))


def _find_schema_mismatch(schema: pa.Schema, layout: SchemaContract) -> str | None:
    if not layout.exact:
        schema = pa.schema(
            field
            for name in layout.schema.names
            for field in schema
            if field.name == name
        )
    actual = _stored_columns(schema)
    expected = _stored_columns(layout.schema)
    if sorted(schema.names) != sorted(layout.schema.names):
        return COLUMNS
    for problem, attribute in (
        (ORDER, "name"),
        (TYPES, "type"),
        (NULLABILITY, "required"),
    ):
        if any(
            getattr(expected_col, attribute) != getattr(actual_col, attribute)
            for expected_col, actual_col in zip(expected, actual)
        ):
            return problem
    return None


def read_footer(file_size: int, read_from: Callable[[int], bytes]) -> bytes:
    """Read a Parquet footer using ``read_from``, which returns the bytes from an offset to the end of the file."""
    trailer = read_from(max(file_size - _TRAILER_BYTES, 0))
    footer_size = int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES
    return read_from(file_size - footer_size) if footer_size <= file_size else trailer


def build_unreadable_result(error: Exception) -> dict:
    """Build the validation result for a file whose content raised one of ``CORRUPT_FILE_ERRORS``."""
    return {"ok": False, "problem": UNREADABLE, "found": str(error)}


def validate_footer(
    content: bytes | pa.Buffer, layout: SchemaContract = LINE_CONTRACT
) -> dict:
    """Validate a file or its footer. Takes prefetched bytes so a storage outage is not mistaken for corruption."""
    try:
        parquet = pq.ParquetFile(pa.BufferReader(content))
        problem = _find_schema_mismatch(parquet.schema_arrow, layout)
    except CORRUPT_FILE_ERRORS as error:
        return build_unreadable_result(error)
    row_groups = map(parquet.metadata.row_group, range(parquet.num_row_groups))
    chunks = [
        row_group.column(index)
        for row_group in row_groups
        for index in range(row_group.num_columns)
    ]
    required_columns = {field.name for field in layout.schema if not field.nullable}
    chunks_to_check = [
        chunk
        for chunk in chunks
        if problem == NULLABILITY and chunk.path_in_schema in required_columns
    ]
    return {
        "ok": problem is None,
        "problem": problem,
        "row_count": parquet.metadata.num_rows,
        "found": describe_schema(parquet.schema_arrow) if problem else None,
        "codecs": sorted({chunk.compression for chunk in chunks}),
        "may_lack_values": any(
            not chunk.is_stats_set or chunk.statistics.null_count != 0
            for chunk in chunks_to_check
        ),
    }


def _validate_file_batches(
    layout: SchemaContract, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    access = FileAccess()

    def fetch_footer(files: pa.RecordBatch, index: int) -> bytes:
        with access.open(files, index) as source:
            return read_footer(
                source.size(),
                lambda offset: source.read_at(source.size() - offset, offset),
            )

    for files in batches:
        keys = files["object_key"].to_pylist()
        validation_results = [
            {"object_key": key, **validate_footer(fetch_footer(files, index), layout)}
            for index, key in enumerate(keys)
        ]
        yield pa.RecordBatch.from_pylist(validation_results, VALIDATION_RESULT_SCHEMA)


def validate_file_schemas(
    files: DataFrame, layout: SchemaContract = LINE_CONTRACT
) -> DataFrame:
    """Return one result per file: ``object_key``, ``ok``, ``problem``, ``row_count``, ``found`` and ``codecs``.

    ``found`` holds the actual schema on a mismatch (compare with ``describe_schema()``), or the error message for
    an unreadable file. ``may_lack_values`` means that neither nullability flags nor column statistics rule out
    nulls in a required column.
    """
    return files.mapInArrow(
        partial(_validate_file_batches, layout),
        from_arrow_schema(VALIDATION_RESULT_SCHEMA),
    )


def get_schema_mismatches(validation_results: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their ``problem`` and the ``expected`` and ``found`` schemas."""
    expected = F.lit(describe_schema()).alias("expected")
    return validation_results.where(~F.col("ok")).select(
        "object_key", "problem", expected, "found"
    )
