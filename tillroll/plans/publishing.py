"""Jobs that publish tables: the batch report publisher, the bronze, silver and
gold layers, and the dashboard refresh.

Every table is replaced as a whole (overwrite), so a rerun on unchanged input
leaves the same tables and never rows of two runs side by side. Jobs write the
wide table first and compute the smaller tables from what was written, which
cuts the lineage and avoids recomputing the joins for every output.
Dimension keys are checked before anything of a layer is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, dashboard, dimensions, lines, reports, spelling, star
from tillroll.session import new_run_dir, use_utc
from tillroll.sources import tables
from tillroll.sources.schemas import CSV_LINE_SCHEMA, CUSTOMER_SCHEMA, PRODUCT_SCHEMA
from tillroll.sources.sinks import replace_table


def _publish(
    spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    replace_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# Batch reports

def publish_reports(
    spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Validate and enrich sales, then replace gold_fact_sales, gold_top_products,
    gold_monthly_trend and gold_city_revenue under ``output_dir``. Returns the published fact."""
    enriched = star.enriched_sales(cleaning.clean_sales(sales), customers, products)
    return publish_enriched(spark, enriched, output_dir)


def publish_enriched(spark: SparkSession, enriched: DataFrame, output_dir: str) -> DataFrame:
    """The tables of ``publish_reports`` from sales that are already enriched."""
    fact = _publish(spark, enriched, f"{output_dir}/gold_fact_sales")
    replace_table(reports.top_products(fact), f"{output_dir}/gold_top_products")
    replace_table(reports.monthly_trend(fact), f"{output_dir}/gold_monthly_trend")
    replace_table(reports.revenue_by_city(fact), f"{output_dir}/gold_city_revenue")
    return fact


def reports_from_files(
    spark: SparkSession, uploads_path: str, customers_path: str, products_path: str, output_dir: str
) -> DataFrame:
    """The main run from raw files: land them, sum the revenue of their lines, publish the
    reports, and compare the two.

    The files are landed unchanged under ``bronze``. ``raw_revenue`` per product comes
    straight from the lines that the lenient rule keeps, and ``published_revenue`` from
    the published fact, which holds only strictly valid lines of known customers and
    products. A product missing on one side has 0.0 there. The comparison is itself
    written as ``revenue_check``. A rerun replaces every table.
    """
    use_utc(spark)
    bronze = f"{output_dir}/bronze"
    bronze_ingest(spark, raw_file_sources(spark, uploads_path, customers_path, products_path), bronze)
    sales_lines, customers, products = (
        spark.read.parquet(f"{bronze}/{name}") for name in (BRONZE_SALES_LINES, BRONZE_CUSTOMERS, BRONZE_PRODUCTS)
    )
    enriched = star.enriched_sales(lines.silver_sales(sales_lines), customers, products)
    fact = publish_enriched(spark, enriched, output_dir)
    raw = lines.revenue_by_product(sales_lines).withColumnRenamed("total_revenue", "raw_revenue")
    published = fact.groupBy("product_id").agg(F.sum("revenue").alias("published_revenue"))
    check = raw.join(published, "product_id", "full").select(
        "product_id", *[F.coalesce(name, F.lit(0.0)).alias(name) for name in ("raw_revenue", "published_revenue")]
    )
    return _publish(spark, check, f"{output_dir}/revenue_check")


# Layers

BRONZE_SALES_LINES = "sales_lines"
BRONZE_CUSTOMERS = "customers"
BRONZE_PRODUCTS = "products"


def bronze_ingest(
    spark: SparkSession, sources: dict[str, Callable[[], DataFrame]], bronze_dir: str
) -> dict[str, str]:
    """Land each raw dataset unparsed under ``bronze_dir/<name>``; a missing dataset is skipped.

    A table that an earlier run landed is emptied if its source is gone, so that later
    layers never mix two runs. ``sources`` maps a bronze name to a function that opens the raw dataset.
    Returns the names that were landed with their paths.
    """
    landed = {}
    for name, open_source in sources.items():
        try:
            raw = open_source()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                _empty_if_landed(spark, f"{bronze_dir}/{name}")
                continue
            raise
        landed[name] = replace_table(raw, f"{bronze_dir}/{name}")
    return landed


def _empty_if_landed(spark: SparkSession, path: str) -> None:
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    replace_table(spark.createDataFrame([], schema), path)


def raw_sources(spark: SparkSession, data_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """Openers of the three raw datasets of ``data_dir`` for ``bronze_ingest``."""
    return {
        BRONZE_SALES_LINES: lambda: tables.read_csv_lines(spark, data_dir),
        BRONZE_CUSTOMERS: lambda: tables.read_customers(spark, data_dir),
        BRONZE_PRODUCTS: lambda: tables.read_products(spark, data_dir),
    }


def raw_file_sources(
    spark: SparkSession, uploads_path: str, customers_path: str, products_path: str
) -> dict[str, Callable[[], DataFrame]]:
    """Openers of raw files for ``bronze_ingest``: uploaded sales CSV files (landed as
    numbered lines, unparsed) and headed CSV exports of customers and products."""
    return {
        BRONZE_SALES_LINES: lambda: tables.read_upload_lines(spark, uploads_path),
        BRONZE_CUSTOMERS: lambda: tables.read_csv(spark, customers_path, CUSTOMER_SCHEMA, keep_empty=True),
        BRONZE_PRODUCTS: lambda: tables.read_csv(spark, products_path, PRODUCT_SCHEMA, keep_empty=True),
    }


def silver_tables(spark: SparkSession, bronze_dir: str, silver_dir: str) -> DataFrame:
    """Type and validate bronze into silver sales, customers and products.

    Rejected lines go to their own table beside silver. Dimension keys are
    checked before any silver table is written. Returns silver sales.
    """
    raw_lines = spark.read.parquet(f"{bronze_dir}/{BRONZE_SALES_LINES}")
    customers = dimensions.dim_customer(spark.read.parquet(f"{bronze_dir}/{BRONZE_CUSTOMERS}"))
    products = dimensions.dim_product(spark.read.parquet(f"{bronze_dir}/{BRONZE_PRODUCTS}"))
    replace_table(customers, f"{silver_dir}/customers")
    replace_table(products, f"{silver_dir}/products")
    replace_table(lines.silver_rejects(raw_lines), f"{silver_dir}/rejected_lines")
    return _publish(spark, lines.silver_sales(raw_lines), f"{silver_dir}/sales")


def gold_tables(
    spark: SparkSession, silver_dir: str, gold_dir: str, fact_partition_by: list[str] | None = None
) -> DataFrame:
    """Build gold from silver: fact_sales, dim_customer, dim_product, agg_city_sales and
    agg_product_sales. Nothing is written if a dimension key repeats. Returns the gold fact.

    ``fact_partition_by`` (for example ``["event_date"]``) writes the fact in one
    folder per value, so date-filtered readers prune whole folders.
    """
    sales = spark.read.parquet(f"{silver_dir}/sales")
    customers = dimensions.dim_customer(spark.read.parquet(f"{silver_dir}/customers"))
    products = dimensions.dim_product(spark.read.parquet(f"{silver_dir}/products"))
    fact = star.fact_sales(star.enriched_sales(sales, customers, products))
    fact = _publish(spark, fact, f"{gold_dir}/fact_sales", fact_partition_by)
    dim_c = _publish(spark, customers, f"{gold_dir}/dim_customer")
    dim_p = _publish(spark, products, f"{gold_dir}/dim_product")
    with_city = fact.join(dim_c.select("customer_id", "city"), "customer_id")
    replace_table(reports.revenue_by_city(with_city), f"{gold_dir}/agg_city_sales")
    replace_table(reports.catalog_sales(fact, dim_p), f"{gold_dir}/agg_product_sales")
    return fact


def gold_reports(spark: SparkSession, gold_dir: str, report_dir: str) -> None:
    """Publish gold_top_products, gold_monthly_trend and gold_city_revenue from the gold tables."""
    products = spark.read.parquet(f"{gold_dir}/agg_product_sales")
    replace_table(reports.best_of(products), f"{report_dir}/gold_top_products")
    fact = spark.read.parquet(f"{gold_dir}/fact_sales")
    replace_table(reports.monthly_trend(fact), f"{report_dir}/gold_monthly_trend")
    replace_table(spark.read.parquet(f"{gold_dir}/agg_city_sales"), f"{report_dir}/gold_city_revenue")


def refresh_layers(
    spark: SparkSession, sources: dict[str, Callable[[], DataFrame]], root: str,
    fact_partition_by: list[str] | None = None,
) -> DataFrame:
    """One repeatable refresh from raw datasets to bronze, silver, gold and published reports.

    ``sources`` come from ``raw_sources`` for a data folder or from ``raw_file_sources``
    for files as stores deliver them.
    """
    use_utc(spark)
    bronze_ingest(spark, sources, f"{root}/bronze")
    silver_tables(spark, f"{root}/bronze", f"{root}/silver")
    fact = gold_tables(spark, f"{root}/silver", f"{root}/gold", fact_partition_by)
    gold_reports(spark, f"{root}/gold", f"{root}/reports")
    return fact


# Spelling

def standardize_dimensions(
    spark: SparkSession, customers: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Write customers and products with one spelling per city, segment, category and brand.

    Replaces ``customers``, ``products`` and ``spellings`` under ``output_dir``, and returns
    the last: every stored value with its standard.
    """
    of_customers, of_products = ["city", "segment"], ["category", "brand"]
    spellings = _publish(
        spark, spelling.spelling_table([(customers, of_customers), (products, of_products)]),
        f"{output_dir}/spellings",
    )
    replace_table(spelling.with_standard_spelling(customers, of_customers, spellings), f"{output_dir}/customers")
    replace_table(spelling.with_standard_spelling(products, of_products, spellings), f"{output_dir}/products")
    return spellings


# Dashboard

def dashboard_refresh(
    spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Build the star (fact, customer, product and date dimensions) and write the five
    dashboard datasets. Dimension keys are checked first. Returns the KPI row."""
    dim_c = dimensions.dim_customer(customers)
    dim_p = dimensions.dim_product(products)
    enriched = star.enriched_sales(cleaning.clean_sales(sales), dim_c, dim_p)
    fact = _publish(spark, star.fact_sales(enriched), f"{output_dir}/fact_sales")
    dim_c = _publish(spark, dim_c, f"{output_dir}/dim_customer")
    dim_p = _publish(spark, dim_p, f"{output_dir}/dim_product")
    replace_table(dimensions.dim_date(fact), f"{output_dir}/dim_date")
    modeled = fact.join(dim_c, "customer_id").join(dim_p, "product_id")
    replace_table(dashboard.dashboard_city(modeled), f"{output_dir}/dashboard_city")
    replace_table(dashboard.dashboard_trend(fact), f"{output_dir}/dashboard_trend")
    replace_table(dashboard.dashboard_products(modeled), f"{output_dir}/dashboard_products")
    replace_table(dashboard.dashboard_segments(modeled), f"{output_dir}/dashboard_segments")
    kpis = dashboard.dashboard_kpis(modeled)
    return _publish(spark, kpis, f"{output_dir}/dashboard_kpis")


# Jobs taking (spark, data_dir)

def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return (
        tables.read_sales(spark, data_dir),
        tables.read_customers(spark, data_dir),
        tables.read_products(spark, data_dir),
    )


def _root(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """The folder that a job replaces, or a fresh one if none is given."""
    return output_dir or new_run_dir(spark, job)


def publish_reports_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return publish_reports(spark, *_inputs(spark, data_dir), _root(spark, "publish_reports", output_dir))


def bronze_ingest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The landed sales lines; empty if there are none to land."""
    use_utc(spark)
    landed = bronze_ingest(spark, raw_sources(spark, data_dir), _root(spark, "bronze_ingest", output_dir))
    if BRONZE_SALES_LINES not in landed:
        return spark.createDataFrame([], CSV_LINE_SCHEMA)
    return spark.read.parquet(landed[BRONZE_SALES_LINES])


def silver_tables_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    root = _root(spark, "silver_tables", output_dir)
    bronze_ingest(spark, raw_sources(spark, data_dir), f"{root}/bronze")
    return silver_tables(spark, f"{root}/bronze", f"{root}/silver")


def gold_tables_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    root = _root(spark, "gold_tables", output_dir)
    bronze_ingest(spark, raw_sources(spark, data_dir), f"{root}/bronze")
    silver_tables(spark, f"{root}/bronze", f"{root}/silver")
    return gold_tables(spark, f"{root}/silver", f"{root}/gold")


def refresh_layers_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return refresh_layers(spark, raw_sources(spark, data_dir), _root(spark, "refresh_layers", output_dir))


def dashboard_refresh_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return dashboard_refresh(spark, *_inputs(spark, data_dir), _root(spark, "dashboard_refresh", output_dir))


def standardize_dimensions_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    root = _root(spark, "standardize_dimensions", output_dir)
    return standardize_dimensions(
        spark, tables.read_customers(spark, data_dir), tables.read_products(spark, data_dir), root
    )


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, customers, products = _inputs(spark, data_dir)
    return star.enriched_sales(cleaning.clean_sales(sales), customers, products)


def dashboard_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_city(_enriched(spark, data_dir))


def dashboard_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_trend(_enriched(spark, data_dir))


def dashboard_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_products(_enriched(spark, data_dir))


def dashboard_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_segments(_enriched(spark, data_dir))


def dashboard_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_kpis(_enriched(spark, data_dir))
