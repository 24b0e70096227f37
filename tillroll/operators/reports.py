"""Revenue reports over the enriched sales model.

All inputs are enriched sales rows (see ``star.enriched_sales``) unless a
function says otherwise. Aggregations are partial-then-final, so a hot key
(a best-selling product, a big city) is combined map-side before any shuffle.
Rankings compare totals at cents using exact decimal sums, so ties and order
never depend on the order rows were added in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cent_total, exact_total, in_cents
from tillroll.operators.cleaning import valid_price
from tillroll.operators.dimensions import PRODUCT_KEY, distinct_rows

_CENTS = "_cents"


def _cent_total():
    return cent_total(F.col("quantity"), F.col("price"))


def revenue_by_city(enriched: DataFrame) -> DataFrame:
    """Unrounded revenue per customer city as stored; all NULL cities form one group."""
    return enriched.groupBy("city").agg(F.sum("revenue").alias("total_revenue"))


def city_ranking(enriched: DataFrame) -> DataFrame:
    """Every city with a distinct rank: highest total at cents first, then city, NULL last.

    The ranking window runs over the per-city totals, one row per city.
    """
    per_city = enriched.groupBy("city").agg(
        F.sum("revenue").alias("total_revenue"), _cent_total().alias(_CENTS)
    )
    order = Window.orderBy(F.desc(_CENTS), F.asc_nulls_last("city"))
    return per_city.select(
        F.row_number().over(order).cast("int").alias("rank"), "city", "total_revenue"
    ).orderBy("rank")


def product_sales(enriched: DataFrame) -> DataFrame:
    """Revenue per (product, category, brand), the exact sum rounded half up to cents."""
    return enriched.groupBy("product_id", "category", "brand").agg(_cent_total().alias("total_revenue"))


def catalog_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``product_sales`` of sales that have no category and brand yet.

    Sales are summed per product first, so the join sees one row per product however
    many lines the best-seller is on. Each catalog row of a product gets its total.
    """
    totals = sales.groupBy(PRODUCT_KEY).agg(_cent_total().alias("total_revenue"))
    catalog = distinct_rows(products.select(PRODUCT_KEY, "category", "brand"), PRODUCT_KEY)
    return totals.join(catalog, PRODUCT_KEY).select(PRODUCT_KEY, "category", "brand", "total_revenue")


def top_products(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products of enriched sales with the highest revenue at cents, ranked 1..n."""
    return best_of(product_sales(enriched), n)


def best_of(totals: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest rows of ``product_sales``, ranked 1..n.

    Ties go to product_id, then category, then brand, ascending with NULL last.
    ``orderBy`` next to ``limit`` plans as a distributed top-k: each task keeps
    its best n rows and only those are merged.
    """
    ordered = totals.orderBy(
        F.desc("total_revenue"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("category"),
        F.asc_nulls_last("brand"),
    ).limit(n)
    order = Window.orderBy(
        F.desc("total_revenue"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("category"),
        F.asc_nulls_last("brand"),
    )
    return ordered.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "product_id", "category", "brand", "total_revenue",
    ).orderBy("rank")


def monthly_trend(enriched: DataFrame) -> DataFrame:
    """Unrounded revenue per UTC calendar month (yyyy-MM), months without sales absent."""
    return (
        enriched.groupBy(F.date_format("event_timestamp", "yyyy-MM").alias("sales_month"))
        .agg(F.sum("revenue").alias("monthly_revenue"))
        .orderBy("sales_month")
    )


def high_value_sales(enriched: DataFrame, min_revenue: float = 50000.0) -> DataFrame:
    """Lines whose own revenue is at least ``min_revenue`` (inclusive)."""
    return enriched.where(F.col("revenue") >= F.lit(min_revenue))


def transaction_totals(enriched: DataFrame) -> DataFrame:
    """One row per transaction: lines, units and revenue."""
    return enriched.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def customer_spend_summary(enriched: DataFrame) -> DataFrame:
    """Per customer: distinct transactions, units, spend, first and last purchase."""
    return enriched.groupBy("customer_id").agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("revenue").alias("total_sales"),
        F.min("event_timestamp").alias("first_purchase"),
        F.max("event_timestamp").alias("last_purchase"),
    )


def store_monthly_sales(enriched: DataFrame) -> DataFrame:
    """Sales and distinct transactions per store and UTC calendar month."""
    return enriched.groupBy(
        "store_id", F.date_format("event_timestamp", "yyyy-MM").alias("year_month")
    ).agg(
        F.sum("revenue").alias("total_sales"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


def segment_monthly_sales(enriched: DataFrame) -> DataFrame:
    """Sales per stored customer segment and UTC calendar month."""
    return enriched.groupBy(
        "segment", F.date_format("event_timestamp", "yyyy-MM").alias("year_month")
    ).agg(F.sum("revenue").alias("total_sales"))


def quarterly_sales(dated_fact: DataFrame) -> DataFrame:
    """Sales and distinct transactions per calendar year and quarter.

    ``dated_fact`` carries the calendar attributes of each fact row, from
    ``star.join_date`` or computed in place with ``star.with_calendar``.
    """
    return dated_fact.groupBy("year", "quarter").agg(
        F.sum("revenue").alias("total_sales"),
        F.count_distinct("transaction_id").alias("transactions"),
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Sales and distinct transactions for every day from the first to the last sale date.

    The fact is aggregated per day once. Each day with sales is then followed
    by the empty days up to the next day with sales (``lead`` over the daily
    rows, one row per day, so bounded by the time span), which are filled in
    with zeros. No spine is joined and the fact is read once.
    """
    daily = fact.groupBy("event_date").agg(
        F.sum("revenue").alias("total_sales"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    nxt = F.lead("event_date").over(Window.orderBy("event_date"))
    spans = daily.select(
        "*", F.coalesce(F.date_sub(nxt, 1), F.col("event_date")).alias("_last")
    )
    days = spans.select(
        "*", F.explode(F.sequence("event_date", "_last", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    same = F.col("date") == F.col("event_date")
    return days.select(
        "date",
        F.when(same, F.col("total_sales")).otherwise(F.lit(0.0)).alias("total_sales"),
        F.when(same, F.col("transactions")).otherwise(F.lit(0)).cast("bigint").alias("transactions"),
    ).orderBy("date")


def top_products_by_city(sold: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-earning products of each city, totals rounded to cents.

    ``sold`` are sales with their customer's city. They are summed per city and product
    before the join that drops unlisted products, which keeps a best-seller's lines out
    of it. A product with several catalog rows counts once for each.
    The window ranks per-(city, product) totals, so each city partition holds at
    most one row per product; Spark applies the rank limit before the shuffle.
    """
    summed = sold.groupBy("city", PRODUCT_KEY).agg(
        exact_total(F.col("quantity"), F.col("price")).alias("_exact"),
        F.sum(F.col("quantity") * F.col("price")).alias("_plain"),
    )
    catalog = distinct_rows(products.select(PRODUCT_KEY, "category", "brand"), PRODUCT_KEY)
    all_exact = F.count("_exact") == F.count(F.lit(1))
    per = summed.join(catalog, PRODUCT_KEY).groupBy("city", PRODUCT_KEY).agg(
        in_cents(F.when(all_exact, F.try_sum("_exact")), F.sum("_plain")).alias(_CENTS)
    )
    w = Window.partitionBy("city").orderBy(F.desc(_CENTS), F.asc_nulls_last("product_id"))
    ranked = per.select(
        "city",
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        F.col(_CENTS).alias("total_revenue"),
    )
    return ranked.where(F.col("rank") <= n)


def brand_share_in_category(enriched: DataFrame) -> DataFrame:
    """Each brand's share of its category's sales; NULL share when the category total is 0."""
    per = enriched.groupBy("category", "brand").agg(F.sum("revenue").alias("total_sales"))
    category_total = F.sum("total_sales").over(Window.partitionBy("category"))
    return per.select(
        "category", "brand", "total_sales",
        F.try_divide(F.col("total_sales"), F.nullif(category_total, F.lit(0.0))).alias("share"),
    )


def high_value_share_by_segment(enriched: DataFrame, min_revenue: float = 50000.0) -> DataFrame:
    """Per segment: total sales, sales and count of lines of at least ``min_revenue``, and their share."""
    high = F.col("revenue") >= F.lit(min_revenue)
    per = enriched.groupBy("segment").agg(
        F.sum("revenue").alias("total_sales"),
        F.coalesce(F.sum(F.when(high, F.col("revenue"))), F.lit(0.0)).alias("high_value_sales"),
        F.count(F.when(high, F.lit(1))).alias("high_value_lines"),
    )
    return per.withColumn(
        "share", F.try_divide(F.col("high_value_sales"), F.nullif(F.col("total_sales"), F.lit(0.0)))
    )


def approx_distinct_customers_by_city(enriched: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Lines and a HyperLogLog++ estimate of distinct customers per city.

    HyperLogLog++ keeps a fixed-size sketch per city, so the aggregate never
    holds the customer ids themselves. With the default 1% relative standard
    deviation an estimate is within 5% of the exact count with overwhelming
    probability; small counts are exact. The estimate is capped at the line count.
    """
    per = enriched.groupBy("city").agg(
        F.count(F.lit(1)).alias("sales_lines"),
        F.approx_count_distinct("customer_id", relative_sd).alias("_approx"),
    )
    return per.select("city", "sales_lines", F.least("_approx", "sales_lines").alias("approx_customers"))


def approx_order_value_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact transaction count and approximate 50th, 90th and 99th percentiles of basket revenue.

    ``totals`` has one ``revenue`` per transaction (see ``transaction_totals``).
    ``percentile_approx`` returns actual values whose rank is within
    1/accuracy of the target, from mergeable per-task summaries.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    agg = totals.agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
    return agg.select(
        "transactions",
        F.try_element_at("_q", F.lit(1)).alias("p50"),
        F.try_element_at("_q", F.lit(2)).alias("p90"),
        F.try_element_at("_q", F.lit(3)).alias("p99"),
    )


def monthly_cohort_retention(enriched: DataFrame) -> DataFrame:
    """Customers grouped by the UTC month of their first purchase, and how many of each
    cohort buy again in every later month.

    Sales are first reduced to distinct (customer, month) pairs with a partial
    aggregate, so a very active customer contributes one row per month. A
    window over each customer's months (a few dozen rows at most) gives the
    cohort; actives are counted per (cohort, month), and the cohort's size is
    its count in the cohort month itself. Columns: cohort_month, year_month,
    months_since (0 for the cohort month), active_customers, cohort_customers
    and retention = active_customers / cohort_customers.
    """
    active = enriched.select(
        "customer_id", F.trunc(F.to_date("event_timestamp"), "month").alias("m")
    ).distinct()
    tagged = active.select("m", F.min("m").over(Window.partitionBy("customer_id")).alias("cohort"))
    per_month = tagged.groupBy("cohort", "m").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("m") == F.col("cohort"), F.col("active_customers"))).over(
        Window.partitionBy("cohort")
    )
    return per_month.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.date_format("m", "yyyy-MM").alias("year_month"),
        F.months_between("m", "cohort").cast("int").alias("months_since"),
        "active_customers",
        size.alias("cohort_customers"),
        (F.col("active_customers") / size).alias("retention"),
    )


def product_price_history(sold: DataFrame, products: DataFrame) -> DataFrame:
    """Every price each product sold at, with when it was first and last seen and how
    much sold at it; shows price changes and promotions over time.

    Sales are summed per (product_id, price) before unlisted products are dropped, so that
    step sees one row per price. A product with several catalog rows counts once.
    Columns: product_id, price, first_sold, last_sold, lines, units and revenue.
    """
    return sold.groupBy(PRODUCT_KEY, "price").agg(
        F.min("event_timestamp").alias("first_sold"),
        F.max("event_timestamp").alias("last_sold"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("revenue").alias("revenue"),
    ).join(products.select(PRODUCT_KEY), PRODUCT_KEY, "left_semi")


def refund_lines_by_product(sales: DataFrame) -> DataFrame:
    """Returns per product id as stored: lines of the raw export with a negative quantity.

    Lines with missing ids or unreadable times count too. One without a usable price
    counts, but adds nothing to ``refund_amount``.
    """
    units = -F.col("quantity").cast("bigint")
    return sales.where(F.col("quantity") < 0).groupBy(PRODUCT_KEY).agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(units).alias("returned_units"),
        F.coalesce(F.sum(F.when(valid_price(), units * F.col("price"))), F.lit(0.0)).alias("refund_amount"),
    )
