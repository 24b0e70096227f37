"""Cross-report invariants at sf0.01, result order of the ordered reports, and plans
that never leave the JVM."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import cleaning, dashboard, dimensions, measures, reports, star
from tillroll.plans import line_jobs, publishing, sales_jobs
from tillroll.sources import tables


@pytest.fixture(scope="module")
def model(spark):
    d = data_dir("sf0.01")
    sales = tables.read_sales(spark, d)
    customers = tables.read_customers(spark, d)
    products = tables.read_products(spark, d)
    clean = cleaning.clean_sales(sales)
    enriched = star.enriched_sales(clean, customers, products)
    return {"d": d, "sales": sales, "customers": customers, "products": products,
            "clean": clean, "enriched": enriched, "fact": star.fact_sales(enriched)}


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_breakdowns_add_up_to_total_sales(model):
    e = model["enriched"]
    total = measures.total_sales(e).first()["total_sales"]
    for part, col in [
        (reports.revenue_by_city(e), "total_revenue"),
        (reports.segment_monthly_sales(e), "total_sales"),
        (reports.monthly_trend(e), "monthly_revenue"),
        (reports.transaction_totals(e), "revenue"),
        (dashboard.dashboard_products(e), "total_sales"),
    ]:
        assert _sum(part, col) == pytest.approx(total, rel=1e-9)
    assert _sum(reports.product_sales(e), "total_revenue") == pytest.approx(total, abs=0.01 * e.count())


def test_quarantines_complete_their_inputs(model):
    assert model["clean"].count() + cleaning.rejected_sales(model["sales"]).count() == model["sales"].count()
    orphans = star.orphan_sales(model["clean"], model["customers"], model["products"]).count()
    kept = model["clean"].join(model["customers"].select("customer_id").distinct(), "customer_id", "left_semi") \
        .join(model["products"].select("product_id").distinct(), "product_id", "left_semi").count()
    assert orphans + kept == model["clean"].count()


def test_transactions_agree_between_measures(model):
    e = model["enriched"]
    aov = measures.average_order_value(e).first()
    assert reports.transaction_totals(e).count() == aov["transactions"]
    kpis = measures.headline_figures(e).first()
    assert kpis["average_order_value"] == pytest.approx(aov["average_order_value"])


def test_ordered_reports_come_in_order(spark, model):
    d = model["d"]
    products = [r["product_id"] for r in line_jobs.revenue_by_product(spark, d).collect()]
    assert products == sorted(products)
    months = [r["sales_month"] for r in sales_jobs.monthly_trend(spark, d).collect()]
    assert months == sorted(months) and len(months) == len(set(months))
    assert [r["rank"] for r in sales_jobs.top_products(spark, d).collect()] == [1, 2, 3, 4, 5]
    ranks = [r["rank"] for r in sales_jobs.city_ranking(spark, d).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    trend = [r["year_month"] for r in publishing.dashboard_trend_job(spark, d).collect()]
    assert trend == sorted(trend)


_PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                 "PythonMapInArrow")
_NOT_A_PLAN = {"load_clean_sales", "load_enriched_sales", "load_fact_sales", "customer_segments_learned",
               "product_pairs_bought_together"}


@pytest.mark.parametrize("name", sorted(
    n for n, f in inspect.getmembers(sales_jobs, inspect.isfunction)
    if f.__module__ == sales_jobs.__name__ and n not in _NOT_A_PLAN
))
def test_plans_evaluate_no_python(spark, name):
    plan = getattr(sales_jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in _PYTHON_NODES), name
