"""Fixed schemas of the retail datasets. Schemas are applied on read, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SALES_ID_COLUMNS = ["transaction_id", "customer_id", "product_id", "store_id"]

SALES_SCHEMA = StructType(
    [StructField(name, StringType()) for name in SALES_ID_COLUMNS]
    + [
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("timestamp", StringType()),
    ]
)
SALES_COLUMNS = SALES_SCHEMA.fieldNames()

CUSTOMER_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ["customer_id", "name", "city", "segment"]]
)

PRODUCT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ["product_id", "category", "brand"]]
)

CSV_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_number", IntegerType()),
        StructField("line", StringType()),
    ]
)

EVENT_FEED_SCHEMA = StructType(
    [
        StructField("arrival_seq", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("file_name", StringType()),
        StructField("value", StringType()),
    ]
)

# Header line of a sales CSV upload.
SALES_CSV_HEADER = ",".join(SALES_COLUMNS)
