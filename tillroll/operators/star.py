"""The enriched sales model and the star schema built on it.

Sales are joined to customers and products by exact key equality. The joins
are plain equi-joins without hints: adaptive execution broadcasts a dimension
when its measured size is small and otherwise sort-merges, splitting skewed
keys (a best-selling product, a very active customer) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CLEAN_COLUMNS
from tillroll.operators.dimensions import (
    CUSTOMER_KEY,
    PRODUCT_KEY,
    calendar_attributes,
    distinct_rows,
)

CUSTOMER_ATTRIBUTES = ["name", "city", "segment"]
PRODUCT_ATTRIBUTES = ["category", "brand"]

ENRICHED_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "store_id",
    "name", "city", "segment", "category", "brand",
    "quantity", "price", "revenue", "event_timestamp",
]
FACT_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "store_id",
    "quantity", "price", "revenue", "event_timestamp",
]
FACT_WITH_DATE_COLUMNS = FACT_COLUMNS + ["event_date"]


def join_customer(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean sales with name, city and segment; sales of unknown customers are dropped."""
    dim = distinct_rows(customers.select(CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES), CUSTOMER_KEY)
    return clean.join(dim, CUSTOMER_KEY, "inner").select(*CLEAN_COLUMNS, *CUSTOMER_ATTRIBUTES)


def join_product(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Clean sales with category and brand; sales of unknown products are dropped."""
    dim = distinct_rows(products.select(PRODUCT_KEY, *PRODUCT_ATTRIBUTES), PRODUCT_KEY)
    return clean.join(dim, PRODUCT_KEY, "inner").select(*CLEAN_COLUMNS, *PRODUCT_ATTRIBUTES)


def enriched_sales(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid sales joined to their customer and product, in the thirteen reporting columns.

    Exact repeated dimension rows count once; a key with several different rows
    gives one sales row per combination, as an inner join does.
    """
    cust = distinct_rows(customers.select(CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES), CUSTOMER_KEY)
    prod = distinct_rows(products.select(PRODUCT_KEY, *PRODUCT_ATTRIBUTES), PRODUCT_KEY)
    return (
        clean.join(cust, CUSTOMER_KEY, "inner")
        .join(prod, PRODUCT_KEY, "inner")
        .select(*ENRICHED_COLUMNS)
    )


def orphan_sales(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Valid sales whose customer or product is unknown, with ``missing`` = customer, product or both."""
    cust_keys = (
        customers.select(CUSTOMER_KEY).where(F.col(CUSTOMER_KEY).isNotNull()).distinct()
        .withColumn("_has_customer", F.lit(True))
    )
    prod_keys = (
        products.select(PRODUCT_KEY).where(F.col(PRODUCT_KEY).isNotNull()).distinct()
        .withColumn("_has_product", F.lit(True))
    )
    flagged = clean.join(cust_keys, CUSTOMER_KEY, "left").join(prod_keys, PRODUCT_KEY, "left")
    no_customer = F.col("_has_customer").isNull()
    no_product = F.col("_has_product").isNull()
    missing = (
        F.when(no_customer & no_product, F.lit("both"))
        .when(no_customer, F.lit("customer"))
        .when(no_product, F.lit("product"))
    )
    return (
        flagged.where(no_customer | no_product)
        .select(*CLEAN_COLUMNS, missing.alias("missing"))
    )


def fact_sales(enriched: DataFrame) -> DataFrame:
    """The sales fact: one row per enriched line, eight fact columns and the UTC ``event_date``."""
    return enriched.select(*FACT_COLUMNS, F.to_date("event_timestamp").alias("event_date"))


def join_date(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows with the calendar attributes of their sale date.

    The calendar is broadcast: it holds one row per day of the covered years and
    the accepted time forms have four-digit years, so it can never exceed a few
    million rows and in practice has a few thousand. The fact is not shuffled.
    """
    cal = calendar.select("date", "year", "month", "month_name", "quarter", "year_month")
    return (
        fact.join(F.broadcast(cal), fact["event_date"] == cal["date"], "inner")
        .select(*[fact[c] for c in FACT_WITH_DATE_COLUMNS], "year", "month", "month_name",
                "quarter", "year_month")
    )


def star_slice(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    segment: str | None = "Loyalty",
    category: str | None = "Audio",
    year: int | None = 2024,
) -> DataFrame:
    """Fact rows whose customer has ``segment``, product has ``category`` and date is in ``year``.

    Each dimension filter is a left semi join with the matching keys, so the
    fact is never multiplied. A None parameter does not filter.
    """
    out = fact
    if year is not None:
        out = out.where(F.year("event_date") == F.lit(year))
    if segment is not None:
        keys = customers.where(F.col("segment") == F.lit(segment)).select(CUSTOMER_KEY)
        out = out.join(keys, CUSTOMER_KEY, "left_semi")
    if category is not None:
        keys = products.where(F.col("category") == F.lit(category)).select(PRODUCT_KEY)
        out = out.join(keys, PRODUCT_KEY, "left_semi")
    return out.select(*fact.columns)


def with_calendar(fact: DataFrame) -> DataFrame:
    """Calendar attributes computed in place from ``event_date``, for reports that only group by them."""
    return fact.select("*", *calendar_attributes("event_date"))
