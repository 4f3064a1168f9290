"""Test that, for any file layout, jobs return complete results or raise an error naming the invalid file."""

import uuid
from collections import namedtuple
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.comparison import assert_same_rows
from tests.samples import (
    SHOP_LINES,
    SHOP_REPORTS,
    make_edge_case_files,
    make_deliveries,
    to_parquet_bytes,
    write_files,
)
from tillbook.errors import SchemaError
from tillbook.plans.jobs import kpi_summary
from tillbook.publishing.jobs import (
    audit_reports,
    export_reports_from_store,
    refresh_publication,
)
from tillbook.schema import OBJECT_SCHEMA
from tillbook.sources import tables
from tillbook.streaming import sinks
from tillbook.streaming.jobs import stream_classify_lines

DELIVERIES = make_deliveries(1, "2011-03-01", *SHOP_LINES)
FIRST = slice(4)
REST = slice(4, None)
ALL = slice(None)
LAYOUTS = {
    "nested file": {"a.parquet": FIRST, "b2/b.parquet": REST},
    "folder per batch": {"b1/a.parquet": FIRST, "b2/A.PARQUET": REST},
    "backup beside the file": {"a.parquet": ALL, "a.parquet.bak": ALL},
    "folder named like a partition": {"country=all/a.parquet": ALL},
    "many files": {
        f"{index % 3}/{index}.parquet": slice(index, index + 1) for index in range(20)
    },
}

# Fake object store bucket with one invoice line per object.
StoredObject = namedtuple("StoredObject", OBJECT_SCHEMA.names)
BUCKET = [
    StoredObject(
        f"curated/{index}.parquet", len(content), datetime(2011, 3, 1), content
    )
    for index, content in enumerate(to_parquet_bytes([row]) for row in SHOP_LINES)
]


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that Spark can open but PyArrow cannot."""
    mount_table = f"store-{uuid.uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    hadoop_conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/data"
    hadoop_conf.unset(link_key)


def write_layout(data_dir, layout, without=None):
    for table_name in (tables.ARCHIVE, tables.HISTORY, tables.BATCHES):
        schema = to_arrow_schema(tables.SCHEMAS[table_name])
        schema = schema.remove(schema.get_field_index(without)) if without else schema
        files = {
            path: to_parquet_bytes(DELIVERIES[row_slice], schema)
            for path, row_slice in layout.items()
        }
        write_files(tables.table_path(str(data_dir), table_name), files)
    return str(data_dir)


def write_bucket(data_dir, layout, objects=BUCKET):
    schema = pa.schema(
        field.with_nullable(True) for field in to_arrow_schema(OBJECT_SCHEMA)
    )
    files = {
        path: to_parquet_bytes(objects[row_slice], schema)
        for path, row_slice in layout.items()
    }
    write_files(tables.table_path(str(data_dir), tables.OBJECTS), files)
    return str(data_dir)


def test_stream_fails_on_invalid_file_added_after_schema_validation(spark, tmp_path):
    stream = tables.stream_table(
        spark, write_layout(tmp_path / "data", {"a.parquet": FIRST}), tables.BATCHES
    )
    write_layout(tmp_path / "data", {"short.parquet": REST}, without="line_amount")
    with pytest.raises(StreamingQueryException, match="short.parquet lacks"):
        sinks.await_all(sinks.append_to_folder(stream, str(tmp_path / "out")))


@pytest.mark.parametrize(
    "layout", [LAYOUTS["many files"], {"a.parquet": FIRST, "_late/b.parquet": REST}]
)
def test_objects_table_preserves_object_keys(spark, tmp_path, layout):
    assert_same_rows(
        tables.read_table(spark, write_bucket(tmp_path, layout), tables.OBJECTS), BUCKET
    )


def test_null_object_key_raises_error_naming_source_file(spark, tmp_path):
    objects = [*BUCKET, BUCKET[0]._replace(object_key=None)]
    data_dir = write_bucket(
        tmp_path, {"a.parquet": FIRST, "holed.parquet": REST}, objects
    )
    with pytest.raises(SchemaError, match="holed.parquet"):
        tables.read_table(spark, data_dir, tables.OBJECTS)
