"""Queries without a fixed result: approximate sketches against exact answers, and
learned segments on made-up customers with clearly separated behaviour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import reports
from tillroll.plans import sales_jobs


def test_approx_distinct_customers_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = {r["city"]: (r["sales_lines"], r["approx_customers"])
              for r in sales_jobs.approx_distinct_customers_by_city(spark, d).collect()}
    exact = {r["city"]: (r["n"], r["k"]) for r in sales_jobs.load_enriched_sales(spark, d)
             .groupBy("city").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("k")).collect()}
    assert set(approx) == set(exact)
    for city, (lines, estimate) in approx.items():
        n, k = exact[city]
        assert lines == n and estimate <= lines
        if k <= 1:
            assert estimate == k
        else:
            assert abs(estimate - k) <= 0.05 * k


def test_approx_quantiles_are_actual_values_of_near_rank(spark):
    d = data_dir("sf0.01")
    row = sales_jobs.approx_order_value_quantiles(spark, d).first()
    values = sorted(r["revenue"] for r in reports.transaction_totals(
        sales_jobs.load_enriched_sales(spark, d)).collect())
    n = len(values)
    assert row["transactions"] == n
    for q, got in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks, f"p{q} is not an actual basket value"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_approx_quantiles_empty_input(spark):
    empty = spark.createDataFrame([], "transaction_id string, revenue double")
    row = reports.approx_order_value_quantiles(empty).first()
    assert row["transactions"] == 0 and row["p50"] is None
