"""Enriched sales as a SQL view, for analysts who query with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

SALES_VIEW = "sales_enriched"

# The five products that earn the most. Prices that fit a decimal exactly are summed as
# such, so that cents and ties never depend on the order of the rows.
TOP_PRODUCTS_SQL = """
SELECT product_id, category, brand,
       COALESCE(CASE WHEN COUNT(amount) = COUNT(*) THEN CAST(ROUND(TRY_SUM(amount), 2) AS DOUBLE) END,
                ROUND(SUM(revenue), 2)) AS total_revenue
FROM (
  SELECT *, CASE WHEN CAST(TRY_CAST(price AS DECIMAL(27,9)) AS DOUBLE) = price
                 THEN CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(price AS DECIMAL(27,9)) END AS amount
  FROM sales_enriched
)
GROUP BY product_id, category, brand
ORDER BY total_revenue DESC, product_id NULLS LAST, category NULLS LAST, brand NULLS LAST
LIMIT 5
"""


def register_sales_view(enriched: DataFrame, name: str = SALES_VIEW) -> str:
    """Expose enriched sales to Spark SQL under ``name`` (a session-scoped temp view)."""
    enriched.createOrReplaceTempView(name)
    return name
