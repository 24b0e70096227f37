"""Jobs over the typed sales export and the customer and product exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import alerts, baskets, cleaning, cube, dimensions, measures, reports, star
from tillroll.session import use_utc, work_root
from tillroll.sources import tables, views


def load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of the sales export (the strict rule), with the session pinned to UTC."""
    use_utc(spark)
    return cleaning.clean_sales(tables.read_sales(spark, data_dir))


def load_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched sales model every report and measure builds on."""
    return star.enriched_sales(
        load_clean_sales(spark, data_dir),
        tables.read_customers(spark, data_dir),
        tables.read_products(spark, data_dir),
    )


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact built from the enriched sales model."""
    return star.fact_sales(load_enriched_sales(spark, data_dir))


# Validation and quarantine

def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of the sales export with their parsed time and line revenue."""
    return load_clean_sales(spark, data_dir)


def event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with its parsed time, NULL where the text does not parse."""
    use_utc(spark)
    return cleaning.with_event_timestamp(tables.read_sales(spark, data_dir))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row with quantity * price, no discount or tax."""
    use_utc(spark)
    return cleaning.with_line_revenue(tables.read_sales(spark, data_dir))


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows the strict rule drops, with the first rule each breaks."""
    use_utc(spark)
    return cleaning.rejected_sales(tables.read_sales(spark, data_dir))


# Enrichment and the star

def join_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with customer name, city and segment; unknown customers dropped."""
    return star.join_customer(load_clean_sales(spark, data_dir), tables.read_customers(spark, data_dir))


def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with product category and brand; unknown products dropped."""
    return star.join_product(load_clean_sales(spark, data_dir), tables.read_products(spark, data_dir))


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched sales model in its thirteen reporting columns."""
    return load_enriched_sales(spark, data_dir)


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose customer or product is unknown, and which is missing."""
    return star.orphan_sales(
        load_clean_sales(spark, data_dir),
        tables.read_customers(spark, data_dir),
        tables.read_products(spark, data_dir),
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact: enriched lines in the eight fact columns plus the UTC sale date."""
    return load_fact_sales(spark, data_dir)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated customer dimension; fails if a key has different rows."""
    return dimensions.dim_customer(tables.read_customers(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated product dimension; fails if a key has different rows."""
    return dimensions.dim_product(tables.read_products(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free calendar of whole years covering the fact's sale dates."""
    return dimensions.dim_date(load_fact_sales(spark, data_dir))


def join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the calendar attributes of their sale date.

    A date determines its attributes, so they are computed in place and the export is
    read once. ``star.join_date`` joins a published calendar instead.
    """
    dated = star.with_calendar(load_fact_sales(spark, data_dir))
    return dated.select(
        *star.FACT_WITH_DATE_COLUMNS, "year", "month", "month_name", "quarter", "year_month"
    )


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of one customer segment, product category and year."""
    return star.star_slice(
        load_fact_sales(spark, data_dir),
        dimensions.distinct_rows(tables.read_customers(spark, data_dir), "customer_id"),
        dimensions.distinct_rows(tables.read_products(spark, data_dir), "product_id"),
    )


def repeated_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys on several rows of the customer and product exports, and whether they differ."""
    return dimensions.repeated_dimension_rows(
        tables.read_customers(spark, data_dir), tables.read_products(spark, data_dir)
    )


# Reports

def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded revenue per customer city."""
    return reports.revenue_by_city(load_enriched_sales(spark, data_dir))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city ranked by revenue compared at cents."""
    return reports.city_ranking(load_enriched_sales(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product, category and brand, rounded to cents."""
    sold = star.join_customer(load_clean_sales(spark, data_dir), tables.read_customers(spark, data_dir))
    return reports.catalog_sales(sold, tables.read_products(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products that earn the most."""
    return reports.best_of(product_sales(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month, in month order."""
    return reports.monthly_trend(load_enriched_sales(spark, data_dir))


def high_value_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose own revenue is at least 50,000."""
    return reports.high_value_sales(load_enriched_sales(spark, data_dir))


def transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per transaction."""
    return reports.transaction_totals(load_enriched_sales(spark, data_dir))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, units, spend and first and last purchase per customer."""
    return reports.customer_spend_summary(load_enriched_sales(spark, data_dir))


def store_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and distinct transactions per store and month."""
    return reports.store_monthly_sales(load_enriched_sales(spark, data_dir))


def segment_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per stored customer segment and month."""
    return reports.segment_monthly_sales(load_enriched_sales(spark, data_dir))


def quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and distinct transactions per calendar year and quarter."""
    return reports.quarterly_sales(star.with_calendar(load_fact_sales(spark, data_dir)))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and transactions for every day from the first to the last sale."""
    return reports.daily_sales(load_fact_sales(spark, data_dir))


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-earning products of each city."""
    return reports.top_products_by_city(join_customer(spark, data_dir), tables.read_products(spark, data_dir))


def brand_share_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of its category's sales."""
    return reports.brand_share_in_category(load_enriched_sales(spark, data_dir))


def high_value_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each segment's sales from lines of at least 50,000."""
    return reports.high_value_share_by_segment(load_enriched_sales(spark, data_dir))


def approx_distinct_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and an approximate distinct customer count per city."""
    return reports.approx_distinct_customers_by_city(load_enriched_sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of basket value."""
    return reports.approx_order_value_quantiles(
        reports.transaction_totals(load_enriched_sales(spark, data_dir))
    )


def product_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought in at least two of the same baskets."""
    work_root(spark)
    return baskets.product_pairs_bought_together(load_clean_sales(spark, data_dir))


# Measures

def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Total Sales measure over all enriched lines."""
    return measures.total_sales(load_enriched_sales(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales over the exact number of distinct transactions."""
    return measures.average_order_value(load_enriched_sales(spark, data_dir))


def sales_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales measures for every combination of city, segment, category, brand and month."""
    return cube.sales_measures_cube(load_enriched_sales(spark, data_dir))


def average_order_value_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value recomputed per city."""
    return measures.average_order_value(load_enriched_sales(spark, data_dir), by=["city"])


def previous_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales beside the previous calendar month's sales."""
    return measures.previous_month_sales(load_enriched_sales(spark, data_dir)).orderBy("year_month")


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month sales growth as a ratio."""
    return measures.sales_growth(load_enriched_sales(spark, data_dir)).orderBy("year_month")


def category_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month sales growth per product category."""
    return measures.sales_growth(load_enriched_sales(spark, data_dir), by=["category"])


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-selling category, ties listed together."""
    return measures.top_category(load_enriched_sales(spark, data_dir))


def top_category_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-selling category of each city, ties listed together."""
    return measures.top_category(load_enriched_sales(spark, data_dir), by=["city"])


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line forecast of the next three months' sales."""
    return measures.monthly_sales_forecast(reports.monthly_trend(load_enriched_sales(spark, data_dir)))


# Alerts

def hourly_sales_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours with sales below 10,000 in revenue."""
    return alerts.hourly_sales_drop(load_enriched_sales(spark, data_dir))


def hourly_sales_drop_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours below 10,000, counting hours without sales as zero."""
    return alerts.hourly_sales_drop(load_enriched_sales(spark, data_dir), fill_gaps=True)


# Learned segments

def customer_segments_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered by spend, baskets and recency beside their stored segment."""
    from tillroll.operators import segments

    work_root(spark)
    return segments.customer_segments_learned(load_enriched_sales(spark, data_dir))


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-purchase month and how many buy again each later month."""
    return reports.monthly_cohort_retention(load_enriched_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price each product sold at, with when and how much."""
    customers = tables.read_customers(spark, data_dir).select("customer_id")
    sold = load_clean_sales(spark, data_dir).join(customers, "customer_id", "left_semi")
    return reports.product_price_history(sold, tables.read_products(spark, data_dir))


def refund_lines_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines, units and money per product of the sales export."""
    return reports.refund_lines_by_product(tables.read_sales(spark, data_dir))


# Analysts' own SQL

def sales_sql_report(
    spark: SparkSession, data_dir: str, statement: str = views.TOP_PRODUCTS_SQL
) -> DataFrame:
    """What a SQL statement over the view ``sales_enriched`` returns; by default the top products.

    The view stays in the session, where later statements can use it.
    """
    views.register_sales_view(load_enriched_sales(spark, data_dir))
    return spark.sql(statement)
