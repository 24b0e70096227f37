"""Batch readers for the retail datasets.

Each reader takes the folder that holds the datasets and applies the dataset's
fixed schema, so a scan reads only the columns and row groups a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import new_run_dir
from tillroll.sources.schemas import (
    CSV_LINE_SCHEMA,
    CUSTOMER_SCHEMA,
    EVENT_FEED_SCHEMA,
    PRODUCT_SCHEMA,
    SALES_SCHEMA,
)

SALES_TABLE = "retail_sales"
CSV_LINES_TABLE = "sales_csv_lines"
CUSTOMER_TABLE = "customer_records"
PRODUCT_TABLE = "product_catalog"
EVENT_FEED_TABLE = "event_feed"

TABLE_SCHEMAS: dict[str, StructType] = {
    SALES_TABLE: SALES_SCHEMA,
    CSV_LINES_TABLE: CSV_LINE_SCHEMA,
    CUSTOMER_TABLE: CUSTOMER_SCHEMA,
    PRODUCT_TABLE: PRODUCT_SCHEMA,
    EVENT_FEED_TABLE: EVENT_FEED_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one dataset of ``data_dir`` as Parquet with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SALES_TABLE)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_TABLE)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_TABLE)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES_TABLE)


def read_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENT_FEED_TABLE)


def read_csv(spark: SparkSession, path: str, schema: StructType, keep_empty: bool = False) -> DataFrame:
    """Read headed CSV files with a fixed schema.

    Columns bind by position. A field that does not fit its type becomes NULL
    and the row is kept; extra fields are dropped. With ``keep_empty``, for files
    written by another system, ``""`` is empty text while nothing between two commas is
    NULL, and quoted fields may hold line breaks (a file is then not split).
    """
    reader = spark.read.schema(schema).options(header=True, mode="PERMISSIVE", escape='"')
    if keep_empty:
        # The reader's mark for NULL must be one that no field can hold.
        reader = reader.options(multiLine=True, nullValue="\0\0")
    return reader.csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files (in sub-folders too) as one row per line, with the file each came from."""
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_upload_lines(spark: SparkSession, path: str | list[str], line_break: str = "\n") -> DataFrame:
    """Read uploaded text files (in sub-folders too, such as one per store) as
    (file_name, line_number, line), line numbers from 1.

    Text stays exact: a carriage return before the break and empty last lines are kept.
    Give ``line_break="\\r\\n"`` for files that end their lines so.

    Large files are read in splits by several tasks. The lines are first written to the
    work folder with the split they came from and their order in it. A line's number is
    then its place in the split plus the lines of all splits before it, which takes one
    small row per split and no sort or shuffle of the lines.
    """
    folder = new_run_dir(spark, "upload-lines")
    reader = spark.read.options(recursiveFileLookup=True, lineSep=line_break)
    reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    ).write.parquet(f"{folder}/lines")
    placed = spark.read.parquet(f"{folder}/lines")
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = placed.groupBy("file_name", "_split").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    splits.select(
        "file_name", "_split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    ).write.parquet(f"{folder}/splits")
    number = F.col("_place") + F.col("_shift") + 1
    return placed.join(spark.read.parquet(f"{folder}/splits"), ["file_name", "_split"]).select(
        "file_name", number.cast("int").alias("line_number"), "line"
    )
