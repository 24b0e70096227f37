"""Publishing jobs: results match their expected-result SQL, and reruns replace rather than append."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for
from tillroll.operators.dimensions import DimensionKeyError
from tillroll.plans import publishing
from tillroll.plans import expected_sql as sql
from tillroll.sources import tables

CASES = {
    "publish_reports": (publishing.publish_reports_job, sql.PUBLISH_REPORTS_SQL),
    "bronze_ingest": (publishing.bronze_ingest_job, sql.BRONZE_INGEST_SQL),
    "silver_tables": (publishing.silver_tables_job, sql.SILVER_TABLES_SQL),
    "gold_tables": (publishing.gold_tables_job, sql.GOLD_TABLES_SQL),
    "refresh_layers": (publishing.refresh_layers_job, sql.REFRESH_LAYERS_SQL),
    "dashboard_refresh": (publishing.dashboard_refresh_job, sql.DASHBOARD_REFRESH_SQL),
    "dashboard_city": (publishing.dashboard_city_job, sql.DASHBOARD_CITY_SQL),
    "dashboard_trend": (publishing.dashboard_trend_job, sql.DASHBOARD_TREND_SQL),
    "dashboard_products": (publishing.dashboard_products_job, sql.DASHBOARD_PRODUCTS_SQL),
    "dashboard_segments": (publishing.dashboard_segments_job, sql.DASHBOARD_SEGMENTS_SQL),
    "dashboard_kpis": (publishing.dashboard_kpis_job, sql.DASHBOARD_KPIS_SQL),
    "standardize_dimensions": (publishing.standardize_dimensions_job, sql.STANDARDIZE_DIMENSIONS_SQL),
}


@pytest.fixture(scope="module")
def duck():
    return duck_for(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_publishing_job_matches_expected_sql(spark, duck, name):
    job, query = CASES[name]
    actual = [tuple(r) for r in job(spark, data_dir("sf0.01")).collect()]
    expected = duck.execute(query).fetchall()
    assert_same_rows(actual, expected)


def _table_rows(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).collect()), key=repr)


def test_refresh_twice_leaves_same_tables(spark, scratch_dir):
    d = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "refresh")
    publishing.refresh_layers(spark, publishing.raw_sources(spark, d), root)
    names = ["bronze/sales_lines", "silver/sales", "silver/customers", "gold/fact_sales",
             "gold/agg_city_sales", "gold/agg_product_sales", "reports/gold_top_products",
             "reports/gold_monthly_trend", "reports/gold_city_revenue"]
    first = {n: _table_rows(spark, f"{root}/{n}") for n in names}
    publishing.refresh_layers(spark, publishing.raw_sources(spark, d), root)
    second = {n: _table_rows(spark, f"{root}/{n}") for n in names}
    assert first == second
    assert all(first[n] for n in names)


def test_publish_reports_twice_leaves_same_tables(spark, scratch_dir):
    d = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "publish")
    inputs = (tables.read_sales(spark, d), tables.read_customers(spark, d), tables.read_products(spark, d))
    publishing.publish_reports(spark, *inputs, out)
    tabs = ["gold_fact_sales", "gold_top_products", "gold_monthly_trend", "gold_city_revenue"]
    first = {t: _table_rows(spark, f"{out}/{t}") for t in tabs}
    publishing.publish_reports(spark, *inputs, out)
    assert first == {t: _table_rows(spark, f"{out}/{t}") for t in tabs}
    assert len(first["gold_top_products"]) == 5


def test_bronze_skips_missing_dataset(spark, scratch_dir):
    d = data_dir("sf0.001")
    sources = publishing.raw_sources(spark, d)
    sources["returns"] = lambda: spark.read.parquet(os.path.join(scratch_dir, "no-such-dataset"))
    landed = publishing.bronze_ingest(spark, sources, os.path.join(scratch_dir, "bronze"))
    assert set(landed) == {"sales_lines", "customers", "products"}


def test_conflicting_dimension_key_stops_refresh_before_writing(spark, scratch_dir):
    # The odd tables hold customer keys with two different rows.
    root = os.path.join(scratch_dir, "odd-refresh")
    with pytest.raises(DimensionKeyError):
        publishing.refresh_layers(spark, publishing.raw_sources(spark, data_dir("odd")), root)
    assert not os.path.exists(os.path.join(root, "gold"))
    assert not os.path.exists(os.path.join(root, "silver"))


def test_date_partitioned_fact_reads_back_the_same_rows(spark, scratch_dir):
    d = data_dir("sf0.001")
    plain = publishing.refresh_layers(spark, publishing.raw_sources(spark, d), os.path.join(scratch_dir, "plain"))
    root = os.path.join(scratch_dir, "by-date")
    parted = publishing.refresh_layers(spark, publishing.raw_sources(spark, d), root, fact_partition_by=["event_date"])
    assert parted.columns == plain.columns
    assert sorted(map(tuple, parted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert any(name.startswith("event_date=") for name in os.listdir(os.path.join(root, "gold", "fact_sales")))


def test_reports_from_files_compare_raw_and_published_revenue(spark, scratch_dir):
    # Made-up files: p2 is not in the catalog, and u3 has no readable time.
    root = os.path.join(scratch_dir, "file-reports")
    os.makedirs(os.path.join(root, "uploads"))
    files = {
        "uploads/day1.csv": "transaction_id,customer_id,product_id,store_id,quantity,price,timestamp\n"
                            "u1,c1,p1,S1,2,10.50,2024-05-01\nu1,c1,p1,S1,2,10.50,2024-05-01\n"
                            "u2,c1,p2,S1,1,4,2024-05-01\nu3,c1,p1,S1,1,1,soon\n",
        "customers.csv": "customer_id,name,city,segment\nc1,Ann,Oslo,Regular\n",
        "products.csv": "product_id,category,brand\np1,Audio,Kelvo\n",
    }
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(text)
    paths = [os.path.join(root, name) for name in ("uploads", "customers.csv", "products.csv", "out")]
    for _ in range(2):
        check = publishing.reports_from_files(spark, *paths)
        assert sorted(map(tuple, check.collect())) == [("p1", 43.0, 42.0), ("p2", 4.0, 0.0)]
        assert _table_rows(spark, f"{root}/out/gold_top_products") == [(1, "p1", "Audio", "Kelvo", 42.0)]
        assert spark.read.parquet(f"{root}/out/gold_fact_sales").count() == 2


def test_layers_from_raw_files(spark, scratch_dir):
    # Made-up store uploads and exports written as files.
    root = os.path.join(scratch_dir, "raw-files")
    os.makedirs(os.path.join(root, "uploads", "S1"))
    with open(os.path.join(root, "uploads", "S1", "day1.csv"), "w", encoding="utf-8") as f:
        f.write("transaction_id,customer_id,product_id,store_id,quantity,price,timestamp\n"
                "u1,c1,p1,S1,2,10.50,2024-05-01 10:00:00\n"
                "u2,c2,p1,S1,x,10.50,2024-05-01 11:00:00\n"
                'u3,c1,"p2",S1,1,3,2024-05-02\n')
    with open(os.path.join(root, "customers.csv"), "w", encoding="utf-8") as f:
        f.write("customer_id,name,city,segment\nc1,Ann,Oslo,Regular\nc1,Ann,Oslo,Regular\n")
    with open(os.path.join(root, "products.csv"), "w", encoding="utf-8") as f:
        f.write("product_id,category,brand\np1,Audio,Kelvo\np2,Toys,Brix\n")
    sources = publishing.raw_file_sources(
        spark, os.path.join(root, "uploads"), os.path.join(root, "customers.csv"),
        os.path.join(root, "products.csv"),
    )
    sources["returns"] = lambda: spark.read.text(os.path.join(root, "missing"))
    out = os.path.join(root, "lake")
    landed = publishing.bronze_ingest(spark, sources, os.path.join(out, "bronze"))
    assert set(landed) == {"sales_lines", "customers", "products"}
    silver = publishing.silver_tables(spark, os.path.join(out, "bronze"), os.path.join(out, "silver"))
    assert sorted(r["transaction_id"] for r in silver.collect()) == ["u1", "u3"]
    fact = publishing.gold_tables(spark, os.path.join(out, "silver"), os.path.join(out, "gold"))
    assert sorted((r["transaction_id"], r["revenue"]) for r in fact.collect()) == [("u1", 21.0), ("u3", 3.0)]


def test_standard_spelling_is_stable_and_keeps_rows(spark, scratch_dir):
    customers, products = (read(spark, data_dir("odd")) for read in (tables.read_customers, tables.read_products))
    once, twice = os.path.join(scratch_dir, "spelled"), os.path.join(scratch_dir, "spelled-again")
    publishing.standardize_dimensions(spark, customers, products, once)
    written = [spark.read.parquet(f"{once}/{name}") for name in ("customers", "products")]
    again = publishing.standardize_dimensions(spark, *written, twice)
    assert again.where("stored_value != standard_value").count() == 0
    assert written[0].columns == customers.columns and written[0].count() == customers.count()
    for name in ("customers", "products"):
        assert _table_rows(spark, f"{once}/{name}") == _table_rows(spark, f"{twice}/{name}")
