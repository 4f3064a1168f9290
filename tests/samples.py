"""Test data builders. All invoice lines, names and files are synthetic, and some are deliberately corrupted."""

import io
import random
from collections import namedtuple
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.plans.models import analytics_transactions
from tillbook.schema import DELIVERY_COLUMNS, DELIVERY_SCHEMA, LINE_COLUMNS, LINE_SCHEMA
from tillbook.session import create_literal_df
from tillbook.sources import tables
from tillbook.sources.footers import ARROW_LINE_SCHEMA

Line = namedtuple("Line", LINE_COLUMNS)
Delivery = namedtuple("Delivery", DELIVERY_COLUMNS)
File = namedtuple("File", "problem lines content")

ALL_NULLABLE_SCHEMA = pa.schema(
    field.with_nullable(True) for field in ARROW_LINE_SCHEMA
)


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def line(
    invoice="1",
    code="A",
    quantity=1,
    price="10",
    at="2024-01-05 09:00",
    customer="C1",
    country="UK",
    **stored,
):
    """Build an invoice line with consistent derived columns; ``stored`` overrides columns by name."""
    amount = quantity * Decimal(price)
    values = (
        invoice,
        code,
        f"Product {code}",
        quantity,
        to_datetime(at),
        Decimal(price),
        customer,
        country,
    )
    return Line(*values, invoice.startswith("C"), amount)._replace(**stored)


def make_deliveries(batch_id, at, *lines):
    return [Delivery(batch_id, to_datetime(at), *row) for row in lines]


# Two months of transactions, small enough to calculate every expected report by hand.
SHOP_LINES = [
    line("1001", "A", 2, "10", "2011-01-05 09:00", "C1", "UK"),
    line("1001", "B", 1, "5", "2011-01-05 09:00", "C1", "UK"),
    line("1002", "A", 1, "10", "2011-01-06 10:00", "C2", "France"),
    line("C1001", "A", -1, "10", "2011-01-07 11:00", "C1", "UK"),
    line(
        "ADJ1", "ADJ", 0, "0", "2011-01-08 12:00", None, "UK", description="Adjustment"
    ),
    line("1003", "A", 1, "10", "2011-02-01 09:00", "C1", "UK"),
    line("1004", "B", 3, "5", "2011-02-02 10:00", "C3", "France"),
    line("1005", "C", 2, "7.5", "2011-02-02 11:00", None, "Germany"),
    line("ADJ2", "C", -1, "7.5", "2011-02-03 12:00", None, "Germany"),
]
JANUARY = date(2011, 1, 1)
FEBRUARY = date(2011, 2, 1)
SHOP_REPORTS = {
    "kpi_summary": [
        (9, 6, 1, 2, 75, 57.5, 5, 15.0, 1, 16.67, 3, date(2011, 1, 5), date(2011, 2, 3))
    ],
    "monthly_sales": [(JANUARY, 35, 10, 25, 2, 1, 2), (FEBRUARY, 40, 0, 32.5, 3, 0, 2)],
    "product_performance": [
        ("A", "Product A", 4, 40, 3, 2, 1, 10, 30),
        ("B", "Product B", 4, 20, 2, 2, 0, 0, 20),
        ("C", "Product C", 2, 15, 1, 0, 0, 0, 7.5),
    ],
    "country_performance": [
        ("UK", 35, 2, 17.5, 1, 10, 1, 25),
        ("France", 25, 2, 12.5, 0, 0, 2, 25),
        ("Germany", 15, 1, 15.0, 0, 0, 0, 7.5),
    ],
    "customer_monthly": [(JANUARY, 2, 2, 2, 0, 35, 0), (FEBRUARY, 2, 2, 1, 1, 15, 10)],
    "data_quality_summary": [
        (
            9,
            6,
            1,
            2,
            0,
            3,
            3,
            1,
            75,
            -10,
            -7.5,
            57.5,
            datetime(2011, 1, 5, 9),
            datetime(2011, 2, 3, 12),
        )
    ],
}


def create_lines_df(spark, lines):
    return create_literal_df(spark, lines, LINE_SCHEMA)


def create_deliveries_df(spark, deliveries):
    return create_literal_df(spark, deliveries, DELIVERY_SCHEMA)


def build_line_model(spark, lines):
    return analytics_transactions(create_lines_df(spark, lines))


def to_parquet_bytes(rows, schema=ARROW_LINE_SCHEMA, **options):
    records = [row if isinstance(row, dict) else row._asdict() for row in rows]
    sink = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(records, schema), sink, **options)
    return sink.getvalue()


def schema_with_field(name, **overrides):
    """Return the line schema with one field modified by the ``type``, ``nullable`` or ``rename`` overrides."""
    field = ARROW_LINE_SCHEMA.field(name)
    updated_field = pa.field(
        overrides.get("rename", name),
        overrides.get("type", field.type),
        overrides.get("nullable", field.nullable),
    )
    return ARROW_LINE_SCHEMA.set(ARROW_LINE_SCHEMA.get_field_index(name), updated_field)


def write_files(root, files):
    for key, content in files.items():
        path = Path(root, key)
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name("_draft")
        temp_path.write_bytes(content)
        temp_path.replace(path)
    return str(root)


def make_object_rows(files):
    modified_at = datetime(2024, 1, 1)
    return [
        {
            "object_key": key,
            "size_bytes": len(content),
            "modified_at": modified_at,
            "file_bytes": content,
        }
        for key, content in files.items()
    ]


def add_table_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table directory."""
    table_dir = Path(tables.table_path(str(data_dir), table_name))
    part_number = len(list(table_dir.glob("*.parquet")))
    write_files(
        table_dir,
        {
            f"part-{part_number}.parquet": to_parquet_bytes(
                rows, to_arrow_schema(tables.SCHEMAS[table_name])
            )
        },
    )


def write_tables(data_dir, files_per_table=1, **rows):
    """Write every table to ``data_dir``. Tables omitted from ``rows`` are written empty."""
    for table_name in tables.SCHEMAS:
        for file_index in range(files_per_table):
            add_table_file(
                data_dir,
                table_name,
                rows.get(table_name, [])[file_index::files_per_table],
            )
    return str(data_dir)


# The last two strings sort differently by code point than by UTF-16 code unit.
CONFUSABLE_TEXTS = [
    "",
    " ",
    "9",
    "10",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "\ufffd",
    "\U0001f600",
]
EDGE_CASE_TEXTS = [
    *CONFUSABLE_TEXTS,
    "  padded  ",
    "padded",
    '12" wide, "deluxe"',
    "two\nlines",
    "windows\r\nbreak\r",
    "back\\slash\\",
    '\\"',
    "#hash",
    "\ttab",
    "null",
    "long " * 600,
]


def _make_edge_case_invoice(rng, start, num_days):
    invoice_timestamp = start + timedelta(
        days=rng.randrange(num_days), hours=rng.choice([0, 2.5, 23.999999])
    )
    prefix = rng.choice(["", "", "", "", "", "C", "c"])
    invoice = prefix + str(rng.randrange(400))
    customer = rng.choice(
        [
            None,
            None,
            "7040",
            "7040",
            "7040",
            rng.choice(CONFUSABLE_TEXTS),
            f"C{rng.randrange(25)}",
        ]
    )
    country = rng.choice(["UK", "UK", "UK", rng.choice(CONFUSABLE_TEXTS)])
    for _ in range(rng.choice([1, 2, 6, 12])):
        code = rng.choice(
            [
                "P1",
                "P2",
                "P3",
                "P4",
                rng.choice(CONFUSABLE_TEXTS),
                f"R{rng.randrange(60)}",
            ]
        )
        quantity = rng.choice([1, 1, 2, 3, 7, 24, 1000, 0, -2]) * (
            -1 if prefix == "C" else 1
        )
        price = rng.choice(
            ["2.5"] * 8 + ["1.001", "3", "25", "0.25", "0.251", "0", "-4"]
        )
        base_line = line(
            invoice, code, quantity, price, invoice_timestamp, customer, country
        )
        edge_case_overrides = [
            {"description": None},
            {"description": rng.choice(EDGE_CASE_TEXTS)},
            {
                "invoice_timestamp": invoice_timestamp
                + timedelta(days=rng.choice([1, 7, 31]))
            },
            {"customer_id": rng.choice([None, "C1"])},
            {"is_cancelled": not base_line.is_cancelled},
            {"line_amount": -base_line.line_amount},
        ]
        yield from [
            base_line._replace(**rng.choice(edge_case_overrides + [{}] * 14))
        ] * rng.choice([1] * 12 + [2, 5])


def make_edge_case_lines(seed, num_invoices, start, num_days):
    """Generate random low-cardinality invoice lines so that ties, duplicates and inconsistencies are common."""
    rng = random.Random(seed)
    return [
        row
        for _ in range(num_invoices)
        for row in _make_edge_case_invoice(rng, to_datetime(start), num_days)
    ]


def make_edge_case_history():
    max_amount = "999999999999999.999"
    boundary_lines = [
        line("gap", at="2024-03-10 02:30"),
        line("C-least", "P1", -(2**31), "0.001"),
        line("C-most", "P2", 1, max_amount),
        line("C-most", "P2", 2**31 - 1, max_amount, line_amount=-Decimal(max_amount)),
        line("C-only", "returned", -1, country="Nowhere"),
        line("free", "gift", country="Zero", line_amount=Decimal(0)),
        line("free", "gift", at="2024-02-05", country="Zero"),
        line("note", "untraded", -3, description=None),
        line("after-a-lull", at="2024-08-31 23:59:59.75"),
    ]
    return (
        make_edge_case_lines(1, 330, "2023-01-20", 470)
        + boundary_lines
        + [line("copied", "P3", customer="7040")] * 600
    )


def make_edge_case_deliveries():
    new_lines = make_edge_case_lines(2, 120, "2024-10-25", 20)
    history = make_edge_case_history()
    week_boundary_lines = [
        line("edge", "E", at="2024-10-28 12:00"),
        line("C-edge", "E", at="2024-11-04 12:00"),
        line("C-beyond", "E", at="2024-11-04 12:00:00.000001"),
        line("C-at-once", "E", at="2024-10-28 12:00"),
    ]
    return [
        *make_deliveries(
            7,
            "2024-11-04 04:00",
            *new_lines[:250],
            *history[:60],
            *week_boundary_lines[1:],
        ),
        *make_deliveries(
            3,
            "2024-11-04 04:00",
            *new_lines[200:420],
            line("first-sale", "untraded", description=None),
        ),
        *make_deliveries(
            -5,
            "2024-11-12 04:00",
            *new_lines[400:],
            *make_edge_case_lines(3, 15, "2022-12-01", 200),
            week_boundary_lines[0],
        ),
        *make_deliveries(
            7, "2024-12-01 00:00", *new_lines[240:300], *new_lines[500:520]
        ),
    ]


def make_edge_case_files():
    """Return test files by object key, each with its expected validation problem, lines and raw bytes."""
    sample_lines = make_edge_case_lines(4, 30, "2024-01-25", 60)
    lines_with_nulls = [
        line(),
        line(country=None),
        line(invoice="", country=None)._replace(quantity=None),
    ]
    reordered_schema = pa.schema(reversed(list(ARROW_LINE_SCHEMA)))
    schema_with_metadata = ARROW_LINE_SCHEMA.with_metadata({"by": "hand"})
    large_string_schema = schema_with_field("invoice", type=pa.large_string())
    dictionary_schema = schema_with_field(
        "country", type=pa.dictionary(pa.int32(), pa.string())
    )
    variants = {
        "curated/2024/data.parquet": (None, sample_lines[:40], ARROW_LINE_SCHEMA),
        "curated/2024/data copy+1%20.parquet": (
            None,
            sample_lines[:40],
            ARROW_LINE_SCHEMA,
        ),
        "curated/2024/late/retry/deep/DATA.PARQUET": (
            None,
            sample_lines[40:70],
            schema_with_metadata,
        ),
        "curated/country=all/[caf\u00e9]{*}.Parquet": (
            None,
            sample_lines[70:90],
            large_string_schema,
        ),
        "curated/.hidden.parquet": (None, sample_lines[90:100], dictionary_schema),
        "curated/_staging/data.parquet": (
            None,
            sample_lines[100:110],
            ARROW_LINE_SCHEMA,
        ),
        "curated/09:30.parquet": (None, sample_lines[110:], ARROW_LINE_SCHEMA),
        "curated/out.parquet/no-rows.parquet": (None, [], ARROW_LINE_SCHEMA),
        "curated-old/data.parquet": (None, SHOP_LINES, ARROW_LINE_SCHEMA),
        "loose.parquet": (None, SHOP_LINES[:2], ARROW_LINE_SCHEMA),
        "rewritten/sound.parquet": ("nullability", SHOP_LINES, ALL_NULLABLE_SCHEMA),
        "rewritten/holed.parquet": (
            "nullability",
            lines_with_nulls,
            ALL_NULLABLE_SCHEMA,
        ),
        "rewritten/no-rows.parquet": ("nullability", [], ALL_NULLABLE_SCHEMA),
        "branch/stricter.parquet": (
            "nullability",
            SHOP_LINES,
            schema_with_field("description", nullable=False),
        ),
        "branch/missing.parquet": ("columns", SHOP_LINES, ARROW_LINE_SCHEMA.remove(7)),
        "branch/extra.parquet": (
            "columns",
            SHOP_LINES,
            ARROW_LINE_SCHEMA.append(pa.field("till", pa.int32())),
        ),
        "branch/Renamed.parquet": (
            "columns",
            SHOP_LINES,
            schema_with_field("description", rename="Description"),
        ),
        "branch/reordered.parquet": ("order", SHOP_LINES, reordered_schema),
        "branch/wider.parquet": (
            "types",
            SHOP_LINES,
            schema_with_field("quantity", type=pa.int64()),
        ),
        "branch/finer.parquet": (
            "types",
            SHOP_LINES,
            schema_with_field("line_amount", type=pa.decimal128(20, 4)),
        ),
        "branch/coarser.parquet": (
            "types",
            SHOP_LINES,
            schema_with_field("invoice_timestamp", type=pa.timestamp("ms")),
        ),
        "branch/zoned.parquet": (
            "types",
            SHOP_LINES,
            schema_with_field("invoice_timestamp", type=pa.timestamp("us", "UTC")),
        ),
    }
    valid_bytes = to_parquet_bytes(SHOP_LINES)
    corrupt_files = {
        "branch/empty.parquet": b"",
        "branch/.cut-off.parquet": valid_bytes[:-20],
        "branch/text.parquet": b"invoice,stock_code\n",
        "branch/garbled.parquet": valid_bytes[:-400] + b"\xff" * 392 + valid_bytes[-8:],
    }
    return {
        **{
            key: File(problem, rows, to_parquet_bytes(rows, schema))
            for key, (problem, rows, schema) in variants.items()
        },
        **{
            key: File("unreadable", None, content)
            for key, content in corrupt_files.items()
        },
    }


def make_edge_case_bucket():
    non_data_files = {
        "curated/_SUCCESS": b"",
        "curated/data.parquet.bak": to_parquet_bytes(SHOP_LINES),
        "notes/handover.txt": b"none",
    }
    return {
        **{key: file.content for key, file in make_edge_case_files().items()},
        **non_data_files,
    }


def write_edge_case_tables(data_dir):
    restated_deliveries = [
        *make_deliveries(7, "2024-12-05 04:00", *SHOP_LINES),
        *make_deliveries(7, "2024-12-09 04:00", *SHOP_LINES[:3], SHOP_LINES[0]),
        *make_deliveries(-5, "2024-01-01 04:00", SHOP_LINES[4]),
        *make_deliveries(4096, "2024-12-05 04:00", SHOP_LINES[5]),
    ]
    return write_tables(
        data_dir,
        files_per_table=2,
        curated_transactions=make_edge_case_history(),
        archive_transactions=make_edge_case_lines(5, 60, "2022-09-01", 160)
        + make_edge_case_history()[:30],
        batch_lines=make_edge_case_deliveries(),
        restated_lines=restated_deliveries,
        store_objects=make_object_rows(make_edge_case_bucket()),
    )
