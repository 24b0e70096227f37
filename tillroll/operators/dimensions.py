"""Customer, product and calendar dimensions.

Dimension exports can hold NULL keys and rows loaded twice. Joins use the
distinct rows with a non-NULL key; the published dimensions additionally
require one row per key and refuse to publish otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER_KEY = "customer_id"
PRODUCT_KEY = "product_id"


class DimensionKeyError(ValueError):
    """A dimension key occurs on two or more different rows."""


def distinct_rows(dimension: DataFrame, key: str) -> DataFrame:
    """Rows with a non-NULL key, exact repeats collapsed to one."""
    return dimension.where(F.col(key).isNotNull()).distinct()


def conflicting_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys of ``rows`` (already distinct) that still occur more than once."""
    return rows.groupBy(key).count().where(F.col("count") > 1).select(key)


def require_unique_key(rows: DataFrame, key: str, name: str) -> None:
    """Raise DimensionKeyError if a key of the distinct rows repeats. Runs one aggregate job."""
    examples = [r[0] for r in conflicting_keys(rows, key).limit(5).collect()]
    if examples:
        raise DimensionKeyError(
            f"{name} dimension: key {key} repeats with different rows, e.g. {examples}"
        )


def dimension(rows: DataFrame, key: str, name: str, columns: list[str]) -> DataFrame:
    """Validated dimension: distinct rows with a non-NULL key, one per key, or DimensionKeyError."""
    distinct = distinct_rows(rows.select(*columns), key)
    require_unique_key(distinct, key, name)
    return distinct


def dim_customer(customers: DataFrame) -> DataFrame:
    return dimension(customers, CUSTOMER_KEY, "customer", ["customer_id", "name", "city", "segment"])


def dim_product(products: DataFrame) -> DataFrame:
    return dimension(products, PRODUCT_KEY, "product", ["product_id", "category", "brand"])


def repeated_keys(rows: DataFrame, key: str, dimension_name: str) -> DataFrame:
    """Keys on two or more rows, with the row count and the number of different rows.

    Rows compare on all columns with NULLs equal (a struct of the row), so
    distinct_rows = 1 means exact repeats only and more means a conflict.
    """
    row = F.struct(*[F.col(c) for c in rows.columns])
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(row).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(dimension_name).alias("dimension"),
            F.col(key).alias("key"),
            "row_count",
            "distinct_rows",
        )
    )


def repeated_dimension_rows(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Key check of both exports: every non-NULL key that occurs on more than one row."""
    return repeated_keys(customers, CUSTOMER_KEY, "customer").unionByName(
        repeated_keys(products, PRODUCT_KEY, "product")
    )


# English month names, January to December, as the calendar publishes them.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def calendar_attributes(date_col: str = "date") -> list:
    """Calendar columns derived from a date column."""
    d = F.col(date_col)
    month_name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d))
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name.alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    ]


def calendar_from_bounds(bounds: DataFrame) -> DataFrame:
    """Calendar of whole years from a one-row frame with dates ``lo`` and ``hi``.

    The days are generated from that one row, so the calendar has at most one
    row per day of the covered years: its size is bounded by the time span,
    not by the data volume. Empty when ``lo`` is NULL.
    """
    days = bounds.select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("date")
    )
    return days.select("date", *calendar_attributes("date"))


def dim_date(fact: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Gap-free calendar of whole years from the first to the last date of ``fact``.

    The only pass over the fact is a global min/max of one date column.
    """
    return calendar_from_bounds(fact.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")))
