"""Each batch job, run on Spark over sf0.01, returns the rows its expected-result SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for
from tillroll.plans import expected_sql as sql
from tillroll.plans import sales_jobs as jobs

CASES = {
    "clean_sales": (jobs.clean_sales, sql.CLEAN_SALES_SQL),
    "event_timestamp": (jobs.event_timestamp, sql.EVENT_TIMESTAMP_SQL),
    "line_revenue": (jobs.line_revenue, sql.LINE_REVENUE_SQL),
    "rejected_sales": (jobs.rejected_sales, sql.REJECTED_SALES_SQL),
    "join_customer": (jobs.join_customer, sql.JOIN_CUSTOMER_SQL),
    "join_product": (jobs.join_product, sql.JOIN_PRODUCT_SQL),
    "enriched_sales": (jobs.enriched_sales, sql.ENRICHED_SALES_SQL),
    "orphan_sales": (jobs.orphan_sales, sql.ORPHAN_SALES_SQL),
    "fact_sales": (jobs.fact_sales, sql.FACT_SALES_SQL),
    "dim_customer": (jobs.dim_customer, sql.DIM_CUSTOMER_SQL),
    "dim_product": (jobs.dim_product, sql.DIM_PRODUCT_SQL),
    "dim_date": (jobs.dim_date, sql.DIM_DATE_SQL),
    "join_date": (jobs.join_date, sql.JOIN_DATE_SQL),
    "star_slice": (jobs.star_slice, sql.STAR_SLICE_SQL),
    "repeated_dimension_rows": (jobs.repeated_dimension_rows, sql.REPEATED_DIMENSION_ROWS_SQL),
    "revenue_by_city": (jobs.revenue_by_city, sql.REVENUE_BY_CITY_SQL),
    "city_ranking": (jobs.city_ranking, sql.CITY_RANKING_SQL),
    "product_sales": (jobs.product_sales, sql.PRODUCT_SALES_SQL),
    "top_products": (jobs.top_products, sql.TOP_PRODUCTS_SQL),
    "monthly_trend": (jobs.monthly_trend, sql.MONTHLY_TREND_SQL),
    "high_value_sales": (jobs.high_value_sales, sql.HIGH_VALUE_SALES_SQL),
    "transaction_totals": (jobs.transaction_totals, sql.TRANSACTION_TOTALS_SQL),
    "customer_spend_summary": (jobs.customer_spend_summary, sql.CUSTOMER_SPEND_SUMMARY_SQL),
    "store_monthly_sales": (jobs.store_monthly_sales, sql.STORE_MONTHLY_SALES_SQL),
    "segment_monthly_sales": (jobs.segment_monthly_sales, sql.SEGMENT_MONTHLY_SALES_SQL),
    "quarterly_sales": (jobs.quarterly_sales, sql.QUARTERLY_SALES_SQL),
    "daily_sales": (jobs.daily_sales, sql.DAILY_SALES_SQL),
    "top_products_by_city": (jobs.top_products_by_city, sql.TOP_PRODUCTS_BY_CITY_SQL),
    "brand_share_in_category": (jobs.brand_share_in_category, sql.BRAND_SHARE_IN_CATEGORY_SQL),
    "high_value_share_by_segment": (jobs.high_value_share_by_segment, sql.HIGH_VALUE_SHARE_BY_SEGMENT_SQL),
    "product_pairs_bought_together": (jobs.product_pairs_bought_together, sql.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL),
    "total_sales": (jobs.total_sales, sql.TOTAL_SALES_SQL),
    "average_order_value": (jobs.average_order_value, sql.AVERAGE_ORDER_VALUE_SQL),
    "average_order_value_by_city": (jobs.average_order_value_by_city, sql.AVERAGE_ORDER_VALUE_BY_CITY_SQL),
    "sales_measures_cube": (jobs.sales_measures_cube, sql.SALES_MEASURES_CUBE_SQL),
    "previous_month_sales": (jobs.previous_month_sales, sql.PREVIOUS_MONTH_SALES_SQL),
    "sales_growth": (jobs.sales_growth, sql.SALES_GROWTH_SQL),
    "category_sales_growth": (jobs.category_sales_growth, sql.CATEGORY_SALES_GROWTH_SQL),
    "top_category": (jobs.top_category, sql.TOP_CATEGORY_SQL),
    "top_category_by_city": (jobs.top_category_by_city, sql.TOP_CATEGORY_BY_CITY_SQL),
    "monthly_sales_forecast": (jobs.monthly_sales_forecast, sql.MONTHLY_SALES_FORECAST_SQL),
    "hourly_sales_drop": (jobs.hourly_sales_drop, sql.HOURLY_SALES_DROP_SQL),
    "hourly_sales_drop_filled": (jobs.hourly_sales_drop_filled, sql.HOURLY_SALES_DROP_FILLED_SQL),
    "monthly_cohort_retention": (jobs.monthly_cohort_retention, sql.MONTHLY_COHORT_RETENTION_SQL),
    "product_price_history": (jobs.product_price_history, sql.PRODUCT_PRICE_HISTORY_SQL),
    "refund_lines_by_product": (jobs.refund_lines_by_product, sql.REFUND_LINES_BY_PRODUCT_SQL),
    "sales_sql_report": (jobs.sales_sql_report, sql.SALES_SQL_REPORT_SQL),
}


@pytest.fixture(scope="module")
def duck():
    return duck_for(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, duck, name):
    job, query = CASES[name]
    actual = [tuple(r) for r in job(spark, data_dir("sf0.01")).collect()]
    expected = duck.execute(query).fetchall()
    assert_same_rows(actual, expected)
