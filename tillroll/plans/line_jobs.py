"""Jobs over the raw CSV lines stores upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import lines
from tillroll.session import use_utc
from tillroll.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_csv_lines(spark, data_dir)


def parse_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw upload lines kept by the lenient line rule, typed."""
    return lines.parse_sales_lines(_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw upload lines the lenient rule skips, with the reason."""
    return lines.rejected_lines(_lines(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product straight from the raw upload lines."""
    return lines.revenue_by_product(_lines(spark, data_dir))


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw upload lines typed and validated with the strict rule."""
    return lines.silver_sales(_lines(spark, data_dir))
