"""Jobs over raw CSV sales lines as stores upload them.

Two rules exist on purpose. The lenient line rule (``parse_sales_lines``) keeps
any line with seven fields, a product, a positive whole quantity and a finite
non-negative price; it accepts missing ids and any time text. The silver rule
(``silver_sales``) types the first seven fields and then applies the strict
``clean_sales`` rule. Both split lines with one built-in regular expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csvfields import csv_fields, decimal_number, whole_number
from tillroll.operators.cleaning import clean_sales, rejection_reason
from tillroll.sources.schemas import SALES_COLUMNS

_INF = float("inf")
LINE_COLUMNS = ["file_name", "line_number", "line"]
PARSED_LINE_COLUMNS = ["file_name", "line_number", *SALES_COLUMNS, "revenue"]


def _with_fields(lines: DataFrame) -> DataFrame:
    # Behind explode the split is one value, which later filters can't repeat.
    return lines.select(*LINE_COLUMNS, F.explode(F.array(csv_fields(F.col("line")))).alias("_f"))


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_f"), F.lit(i))


def _typed_quantity_price() -> tuple[Column, Column]:
    quantity = whole_number(_field(5), "bigint")
    price = decimal_number(_field(6))
    return quantity, price


def _rejection_reason() -> Column:
    quantity, price = _typed_quantity_price()
    return (
        F.when(F.coalesce(_field(1) == "transaction_id", F.lit(False)), F.lit("header"))
        .when(F.size("_f") != 7, F.lit("field_count"))
        .when(_field(3).isNull(), F.lit("missing_product"))
        .when(~F.coalesce(quantity > 0, F.lit(False)), F.lit("bad_quantity"))
        .when(~F.coalesce((price >= 0) & (price < F.lit(_INF)), F.lit(False)), F.lit("bad_price"))
    )


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Lines kept by the lenient rule, as typed sales fields plus ``revenue``.

    Output: file_name, line_number, the seven fields unquoted (quantity BIGINT,
    price DOUBLE, the rest text, untrimmed, empty as NULL) and revenue =
    quantity * price. Repeated lines are kept.
    """
    quantity, price = _typed_quantity_price()
    typed = _with_fields(lines).where(_rejection_reason().isNull()).select(
        "file_name",
        "line_number",
        _field(1).alias("transaction_id"),
        _field(2).alias("customer_id"),
        _field(3).alias("product_id"),
        _field(4).alias("store_id"),
        quantity.alias("quantity"),
        price.alias("price"),
        _field(7).alias("timestamp"),
    )
    return typed.withColumn("revenue", F.col("quantity") * F.col("price"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the lenient rule skips, unchanged, with the first reason.

    Reasons in order: header, field_count, missing_product, bad_quantity, bad_price.
    """
    return (
        _with_fields(lines)
        .withColumn("reason", _rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*LINE_COLUMNS, "reason")
    )


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """Unrounded revenue per product id of the lines the lenient rule keeps.

    No catalog lookup: unknown products are included. Sorted by product id.
    """
    return (
        parse_sales_lines(lines)
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy("product_id")
    )


def typed_sales_lines(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Non-header lines as the seven typed sales columns, after the line columns ``also``.

    The first seven fields are taken (missing ones NULL, further ones ignored);
    quantity is an INT when it is a whole number in range and price a DOUBLE
    when it is a decimal number, otherwise NULL.
    """
    fields = _with_fields(lines).where(
        ~F.coalesce(_field(1) == "transaction_id", F.lit(False))
    )
    return fields.select(
        *also,
        _field(1).alias("transaction_id"),
        _field(2).alias("customer_id"),
        _field(3).alias("product_id"),
        _field(4).alias("store_id"),
        whole_number(_field(5), "int").alias("quantity"),
        decimal_number(_field(6)).alias("price"),
        _field(7).alias("timestamp"),
    )


def silver_sales(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Raw lines typed and validated with the strict ``clean_sales`` rule, with the line columns ``also``."""
    return clean_sales(typed_sales_lines(lines, also), also)


def silver_rejects(lines: DataFrame) -> DataFrame:
    """Raw lines kept out of silver sales, unchanged, with the reason.

    The reason is 'header' or the first strict rule the typed fields break.
    """
    typed = _with_fields(lines).select(
        *LINE_COLUMNS,
        F.coalesce(_field(1) == "transaction_id", F.lit(False)).alias("_header"),
        _field(1).alias("transaction_id"),
        _field(2).alias("customer_id"),
        _field(3).alias("product_id"),
        _field(4).alias("store_id"),
        whole_number(_field(5), "int").alias("quantity"),
        decimal_number(_field(6)).alias("price"),
        _field(7).alias("timestamp"),
    )
    reason = F.when(F.col("_header"), F.lit("header")).otherwise(rejection_reason())
    return (
        typed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*LINE_COLUMNS, "reason")
    )
