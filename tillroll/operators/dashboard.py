"""Datasets behind the five dashboard visuals.

``sales`` are sales rows with the attributes that a dataset groups by: the enriched
sales model, or the star's fact joined to its dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import measures


def dashboard_city(sales: DataFrame) -> DataFrame:
    """Total sales per customer city as stored."""
    return sales.groupBy("city").agg(F.sum("revenue").alias("total_sales"))


def dashboard_trend(sales: DataFrame) -> DataFrame:
    """Monthly total sales with month-over-month growth, in month order."""
    return (
        measures.sales_growth(sales)
        .select("year_month", "total_sales", "sales_growth")
        .orderBy("year_month")
    )


def dashboard_products(sales: DataFrame) -> DataFrame:
    """Total sales per (brand, category) as stored, with no product id and no limit."""
    return sales.groupBy("brand", "category").agg(F.sum("revenue").alias("total_sales"))


def dashboard_segments(sales: DataFrame) -> DataFrame:
    """Total sales per stored customer segment."""
    return sales.groupBy("segment").agg(F.sum("revenue").alias("total_sales"))


def dashboard_kpis(sales: DataFrame) -> DataFrame:
    """One row: total sales, average order value and top category of all sales."""
    return measures.headline_figures(sales)
