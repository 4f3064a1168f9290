"""Explicit input schemas. Schema inference, type widening and schema merging are never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 3)
MONEY = DecimalType(38, 3)

# Name, type and nullability of the ten transaction line columns, in file order.
LINE_SCHEMA = StructType(
    [
        StructField("invoice", StringType(), False),
        StructField("stock_code", StringType(), False),
        StructField("description", StringType(), True),
        StructField("quantity", IntegerType(), False),
        StructField("invoice_timestamp", TimestampNTZType(), False),
        StructField("unit_price", AMOUNT, False),
        StructField("customer_id", StringType(), True),
        StructField("country", StringType(), False),
        StructField("is_cancelled", BooleanType(), False),
        StructField("line_amount", AMOUNT, False),
    ]
)
LINE_COLUMNS = tuple(LINE_SCHEMA.names)
REQUIRED_COLUMNS = tuple(field.name for field in LINE_SCHEMA if not field.nullable)

# A transaction line with the metadata of its delivery batch.
DELIVERY_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("delivered_at", TimestampNTZType(), False),
        *LINE_SCHEMA,
    ]
)
DELIVERY_COLUMNS = tuple(DELIVERY_SCHEMA.names)

# The metadata and content of one object in a storage bucket.
OBJECT_SCHEMA = StructType(
    [
        StructField("object_key", StringType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("modified_at", TimestampNTZType(), False),
        StructField("file_bytes", BinaryType(), False),
    ]
)
