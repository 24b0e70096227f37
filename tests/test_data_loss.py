"""Inputs that must not lose rows. All values are made up for the tests."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from tillroll.operators import lines, reports
from tillroll.plans import publishing, sales_jobs
from tillroll.sources.schemas import CSV_LINE_SCHEMA

PRICED = "product_id string, category string, brand string, quantity int, price double"


@pytest.mark.parametrize(("prices", "total"), [
    ([2e18, 5.0], 2e18), ([3e18], 3e18), ([0.1234567, 0.1234567], 0.25), ([1e-10, 1.0], 1.0), ([0.005], 0.01),
])
def test_every_price_counts(spark, prices, total):
    sales = spark.createDataFrame([("p1", "Tools", "A", 1, p) for p in prices], PRICED)
    assert [r.total_revenue for r in reports.product_sales(sales).collect()] == [total]
    assert [r.total_revenue for r in reports.catalog_sales(sales, sales).collect()] == [total]


def test_very_long_quoted_field(spark):
    name = "x" * 200_000
    line = f'U1,"{name}",P1,S1,2,1.5,2024-01-01'
    parsed = lines.parse_sales_lines(spark.createDataFrame([("f", 1, line)], CSV_LINE_SCHEMA)).collect()
    assert [(r.customer_id, r.revenue) for r in parsed] == [(name, 3.0)]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_inputs_are_parsed_once(spark):
    upload = spark.createDataFrame([("f", 1, "a,b")], CSV_LINE_SCHEMA)
    assert _plan(lines.parse_sales_lines(upload)).count("regexp_extract_all") == 1


def test_sales_are_summed_before_they_meet_the_catalog(spark):
    plan = _plan(sales_jobs.product_sales(spark, data_dir("sf0.001")))
    assert plan.index("Join") < plan.index("Aggregate [product_id")


def test_missing_sales_lines_give_an_empty_table_and_empty_an_earlier_one(spark, scratch_dir):
    source, partial = data_dir("sf0.001"), os.path.join(scratch_dir, "partial")
    spark.read.parquet(f"{source}/customer_records.parquet").write.parquet(f"{partial}/customer_records.parquet")
    layer = os.path.join(scratch_dir, "bronze-rerun")
    assert publishing.bronze_ingest_job(spark, source, layer).count() > 0
    assert publishing.bronze_ingest_job(spark, partial, layer).count() == 0
    assert spark.read.parquet(f"{layer}/sales_lines").count() == 0
    assert spark.read.parquet(f"{layer}/customers").count() > 0
