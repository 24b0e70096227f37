"""Validation of the typed sales export.

``clean_sales`` is the strict rule every report builds on. ``rejected_sales``
is its complement with the reason for each rejection, so the two always add up
to the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.timeparse import parse_sales_time
from tillroll.sources.schemas import SALES_COLUMNS, SALES_ID_COLUMNS

CLEAN_COLUMNS = SALES_COLUMNS + ["event_timestamp", "revenue"]
_INF = float("inf")


def with_event_timestamp(sales: DataFrame) -> DataFrame:
    """Add ``event_timestamp``: the parsed sales time, NULL when the text does not parse."""
    return sales.withColumn("event_timestamp", parse_sales_time(F.col("timestamp")))


def with_line_revenue(sales: DataFrame) -> DataFrame:
    """Add ``revenue`` = quantity * price as a double, with no discount, tax or rounding."""
    return sales.withColumn("revenue", F.col("quantity") * F.col("price"))


def ids_present() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SALES_ID_COLUMNS])


def positive_quantity() -> Column:
    return F.coalesce(F.col("quantity") > 0, F.lit(False))


def valid_price() -> Column:
    """A finite price of at least zero. NaN sorts above infinity in Spark, so ``< inf`` excludes it."""
    price = F.col("price")
    return F.coalesce((price >= 0) & (price < F.lit(_INF)), F.lit(False))


def clean_sales(sales: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Valid sales lines with ``event_timestamp`` and ``revenue`` added, and the columns ``also``.

    A line is valid when its four ids are present, quantity > 0, the price is
    finite and >= 0 (zero is kept) and its time parses. Repeated lines stay.
    The checks are plain comparisons (a NULL result drops the row), so the
    id, quantity and price tests reach the Parquet scan as pushed filters.
    """
    price = F.col("price")
    typed = with_line_revenue(with_event_timestamp(sales.select(*SALES_COLUMNS, *also)))
    return typed.where(
        ids_present()
        & (F.col("quantity") > 0)
        & (price >= 0)
        & (price < F.lit(_INF))
        & F.col("event_timestamp").isNotNull()
    ).select(*CLEAN_COLUMNS, *also)


def rejection_reason() -> Column:
    """The first strict rule a sales row breaks, NULL for a valid row.

    Reasons, tried in order: missing_id, bad_quantity, bad_price, bad_timestamp.
    """
    return (
        F.when(~ids_present(), F.lit("missing_id"))
        .when(~positive_quantity(), F.lit("bad_quantity"))
        .when(~valid_price(), F.lit("bad_price"))
        .when(parse_sales_time(F.col("timestamp")).isNull(), F.lit("bad_timestamp"))
    )


def rejected_sales(sales: DataFrame) -> DataFrame:
    """Sales lines ``clean_sales`` drops, each as often as it occurs, with the first rule it breaks."""
    return (
        sales.select(*SALES_COLUMNS)
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
    )
