"""Readers and writers: CSV files, raw upload text, the SQL view and table replacement.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tillroll.operators import cleaning, lines, reports, star
from tillroll.plans import sales_jobs
from tillroll.sources import tables, views
from tillroll.sources.schemas import CUSTOMER_SCHEMA, SALES_CSV_HEADER, SALES_SCHEMA

ROWS = [
    "t1,c1,p1,s1,2,25000.00,2023-11-05 10:15:00",
    "t2,c1,p2,s1,x,10.00,2023-11-05 10:15:00",
    "t3,c2,p1,s2,1,5.5,2023-11-06",
    'U9,c3,"p,3",s1,1,2.00,2024-01-01',
]


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_reader_binds_by_position_and_nulls_bad_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv", "sales.csv")
    _write(path, "\n".join([SALES_CSV_HEADER, *ROWS]) + "\n")
    df = tables.read_csv(spark, path, SALES_SCHEMA)
    got = {r["transaction_id"]: r["quantity"] for r in df.collect()}
    assert got == {"t1": 2, "t2": None, "t3": 1, "U9": 1}
    assert df.where(F.col("transaction_id") == "U9").first()["product_id"] == "p,3"
    assert cleaning.clean_sales(df).count() == 3


def test_upload_text_feeds_the_lenient_ingest(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "uploads")
    _write(os.path.join(folder, "a.csv"), "\n".join([SALES_CSV_HEADER, *ROWS]) + "\n")
    _write(os.path.join(folder, "b.csv"), "\r\n".join([SALES_CSV_HEADER, ROWS[0], SALES_CSV_HEADER, ROWS[2]]))
    raw = tables.read_upload_lines(spark, folder)
    numbered = {(os.path.basename(r["file_name"]), r["line_number"]): r["line"] for r in raw.collect()}
    assert numbered[("a.csv", 5)] == ROWS[3] and numbered[("b.csv", 4)] == ROWS[2]
    assert len(numbered) == 9
    kept = lines.parse_sales_lines(raw)
    assert sorted(r["transaction_id"] for r in kept.collect()) == ["U9", "t1", "t1", "t3", "t3"]
    reasons = sorted(r["reason"] for r in lines.rejected_lines(raw).collect())
    assert reasons == ["bad_quantity", "header", "header", "header"]


def test_line_numbers_are_exact_over_several_splits(spark, scratch_dir):
    # Made-up text: carriage returns, empty lines in the middle and at the end, no final break.
    texts = {
        "long.csv": [f"line {i}" + "\r" * (i % 3 == 0) + "x" * (i % 50) for i in range(3000)] + ["", "", ""],
        "short.csv": ["h", "", "a"],
    }
    folder = os.path.join(scratch_dir, "splits")
    _write(os.path.join(folder, "S1", "long.csv"), "\n".join(texts["long.csv"]) + "\n")
    _write(os.path.join(folder, "short.csv"), "\n".join(texts["short.csv"]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = tables.read_upload_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(name, i + 1, line) for name, text in texts.items() for i, line in enumerate(text)]
    assert sorted((os.path.basename(r.file_name), r.line_number, r.line) for r in found) == sorted(expected)


def test_csv_reader_can_keep_empty_text_apart(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv", "customers.csv")
    _write(path, 'customer_id,name,city,segment\nc1,,"", x \nc2,"two\r\nlines","say ""hi""",\n')
    rows = tables.read_csv(spark, path, CUSTOMER_SCHEMA, keep_empty=True).collect()
    assert sorted(map(tuple, rows)) == [("c1", None, "", " x "), ("c2", "two\r\nlines", 'say "hi"', None)]


def test_text_reader_keeps_every_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "text", "x.csv")
    _write(path, "\n".join([SALES_CSV_HEADER, *ROWS]) + "\n")
    assert tables.read_text_lines(spark, path).count() == 5


def test_sql_view_gives_the_same_top_products(spark):
    d = data_dir("sf0.01")
    enriched = sales_jobs.load_enriched_sales(spark, d)
    views.register_sales_view(enriched)
    sql_rows = [tuple(r) for r in spark.sql(views.TOP_PRODUCTS_SQL).collect()]
    df_rows = [tuple(r)[1:] for r in reports.top_products(enriched).collect()]
    assert_same_rows(sql_rows, df_rows, ordered=True)


def test_enrichment_on_repeated_dimension_rows(spark):
    # Made-up rows: c1 exported twice identically, c2 with two different rows.
    sales = spark.createDataFrame(
        [("t1", "c1", "p1", "s1", 1, 2.0, "2024-01-01"), ("t2", "c2", "p1", "s1", 1, 3.0, "2024-01-01")],
        SALES_SCHEMA,
    )
    customers = spark.createDataFrame(
        [("c1", "A", "Oslo", "Gold"), ("c1", "A", "Oslo", "Gold"),
         ("c2", "B", "Lima", "Basic"), ("c2", "B", "Rome", "Basic")],
        "customer_id string, name string, city string, segment string",
    )
    products = spark.createDataFrame([("p1", "Tools", "X")], "product_id string, category string, brand string")
    out = star.enriched_sales(cleaning.clean_sales(sales), customers, products)
    assert sorted(r["city"] for r in out.collect()) == ["Lima", "Oslo", "Rome"]


def test_sizing_scales_with_input_and_is_capped():
    from tillroll.session import sizing_conf

    assert sizing_conf(10**6, 8)["spark.sql.shuffle.partitions"] == "24"
    assert sizing_conf(10**12, 80)["spark.sql.shuffle.partitions"] == str(-(-10**12 // (128 << 20)))
    assert sizing_conf(100 * 10**12, 8000)["spark.sql.shuffle.partitions"] == "100000"
