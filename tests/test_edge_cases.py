"""Hand-made edge cases with results worked out by hand.

All ids, names, prices and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import alerts, baskets, cleaning, dimensions, lines, measures, reports, star
from tillroll.operators.dimensions import DimensionKeyError
from tillroll.sources.schemas import CSV_LINE_SCHEMA, CUSTOMER_SCHEMA, PRODUCT_SCHEMA, SALES_CSV_HEADER, SALES_SCHEMA

CUSTOMERS = [
    ("c1", "Ada", "Oslo", "Gold"),
    ("c2", "Ben", "Lima", "Basic"),
    ("c3", "Cy", "Oslo", "Basic"),
    ("c4", "Di", "Cairo", "Trial"),
]
PRODUCTS = [
    ("p1", "Tools", "BrandA"),
    ("p2", "Toys", "BrandB"),
    ("p3", "Tools", "BrandA"),
    ("p4", "Books", "BrandC"),
    ("p5", "Food", "BrandD"),
    ("p6", "Garden", "BrandE"),
]
SALES = [
    ("t1", "c1", "p1", "s1", 2, 25000.00, "2023-11-05 10:15:00"),
    ("t1", "c1", "p3", "s1", 1, 10000.00, "2023-11-05 10:15:00"),
    ("t2", "c2", "p2", "s2", 3, 20000.00, "2023-12-31 23:59:59"),
    ("t3", "c3", "p4", "s1", 1, 10000.00, "2024-02-29 00:00:00"),
    ("t4", "c2", "p5", "s2", 4, 0.25, "2024-02-29 02:30:00"),
    ("t5", "c3", "p6", "s2", 1, 1.00, "2024-03-01 09:00:00"),
    ("t6", "c1", "p6", "s1", 5, 0.00, "2024-03-01 09:10:00"),
    ("t7", "c9", "p4", "s1", 1, 7.00, "2024-03-01 09:20:00"),
    ("t8", "c1", "p9", "s1", 1, 9.00, "2024-03-01 09:30:00"),
    ("t9", "c1", "p1", "s1", 0, 5.00, "2024-03-01 09:40:00"),
    ("t10", "c1", "p1", "s1", 1, -5.00, "2024-03-01 09:40:00"),
    ("t11", None, "p5", "s1", 1, 11.00, "2024-03-01 09:40:00"),
    ("t12", "c1", "p5", "s1", 1, 13.00, "soon"),
    ("t13", "c1", None, "s1", 1, 5.00, "2024-03-01 09:40:00"),
]


def _csv_value(v):
    return "" if v is None else (f"{v:.2f}" if isinstance(v, float) else str(v))


@pytest.fixture(scope="module")
def frames(spark):
    sales = spark.createDataFrame(SALES, SALES_SCHEMA)
    customers = spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)
    products = spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)
    text = [SALES_CSV_HEADER] + [",".join(_csv_value(v) for v in row) for row in SALES]
    csv_lines = spark.createDataFrame(
        [("uploads/test.csv", i + 1, line) for i, line in enumerate(text)], CSV_LINE_SCHEMA
    )
    clean = cleaning.clean_sales(sales)
    enriched = star.enriched_sales(clean, customers, products)
    return {
        "sales": sales, "customers": customers, "products": products, "lines": csv_lines,
        "clean": clean, "enriched": enriched, "fact": star.fact_sales(enriched),
    }


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_lenient_line_rule_keeps_missing_ids_and_any_time(frames):
    kept = lines.parse_sales_lines(frames["lines"])
    assert kept.count() == 11
    totals = _map(lines.revenue_by_product(frames["lines"]), "product_id", "total_revenue")
    assert totals == pytest.approx(
        {"p1": 50000, "p2": 60000, "p3": 10000, "p4": 10007, "p5": 25, "p6": 1, "p9": 9}
    )


def test_strict_rule_keeps_zero_price_and_drops_bad_time(frames):
    clean = frames["clean"]
    assert clean.count() == 9
    assert clean.agg(F.sum("revenue")).first()[0] == pytest.approx(130018)
    reasons = _map(cleaning.rejected_sales(frames["sales"]), "transaction_id", "reason")
    assert reasons == {"t9": "bad_quantity", "t10": "bad_price", "t11": "missing_id",
                       "t12": "bad_timestamp", "t13": "missing_id"}


def test_enrichment_drops_orphans(frames):
    enriched = frames["enriched"]
    assert enriched.count() == 7
    assert measures.total_sales(enriched).first()["total_sales"] == pytest.approx(130002)
    orphans = _map(star.orphan_sales(frames["clean"], frames["customers"], frames["products"]),
                   "transaction_id", "missing")
    assert orphans == {"t7": "customer", "t8": "product"}


def test_high_value_threshold_is_inclusive(frames):
    rows = reports.high_value_sales(frames["enriched"], 50000).select("transaction_id", "product_id").collect()
    assert sorted(map(tuple, rows)) == [("t1", "p1"), ("t2", "p2")]


def test_city_totals_and_months(frames):
    assert _map(reports.revenue_by_city(frames["enriched"]), "city", "total_revenue") == pytest.approx(
        {"Oslo": 70001, "Lima": 60001}
    )
    assert _map(reports.monthly_trend(frames["enriched"]), "sales_month", "monthly_revenue") == pytest.approx(
        {"2023-11": 60000, "2023-12": 60000, "2024-02": 10001, "2024-03": 1}
    )


def test_average_order_value_counts_transactions_once(frames):
    row = measures.average_order_value(frames["enriched"]).first()
    assert row["transactions"] == 6
    assert row["average_order_value"] == pytest.approx(130002 / 6)


def test_hour_at_exactly_the_threshold_does_not_alert(frames):
    hours = [r["hour_start"] for r in alerts.hourly_sales_drop(frames["fact"]).collect()]
    assert hours == [dt.datetime(2024, 2, 29, 2), dt.datetime(2024, 3, 1, 9)]


def test_growth_uses_calendar_months(frames):
    rows = measures.sales_growth(frames["enriched"]).orderBy("year_month").collect()
    assert [r["year_month"] for r in rows] == ["2023-11", "2023-12", "2024-01", "2024-02", "2024-03", "2024-04"]
    growth = [r["sales_growth"] for r in rows]
    assert growth[0] is None and growth[3] is None
    assert growth[1] == 0 and growth[2] == -1 and growth[5] == -1
    assert growth[4] == pytest.approx(-10000 / 10001)


def test_top_category_lists_ties(frames):
    row = measures.top_category(frames["enriched"]).first()
    assert row["top_category"] == "Tools, Toys"
    assert row["category_sales"] == pytest.approx(60000)


def test_top_products_break_ties_on_id(frames):
    rows = reports.top_products(frames["enriched"]).collect()
    assert [r["product_id"] for r in rows] == ["p2", "p1", "p3", "p4", "p5"]
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]


def test_brand_and_category_merge_products(frames):
    from tillroll.operators import dashboard

    out = dashboard.dashboard_products(frames["enriched"])
    assert out.count() == 5
    assert _map(out.where(F.col("brand") == "BrandA"), "category", "total_sales") == {"Tools": 60000}


def test_headline_figures_in_one_row(frames):
    row = measures.headline_figures(frames["enriched"]).first()
    assert row["total_sales"] == pytest.approx(130002)
    assert row["average_order_value"] == pytest.approx(130002 / 6)
    assert row["top_category"] == "Tools, Toys"


def test_empty_input_gives_null_measures(spark, frames):
    empty = frames["enriched"].limit(0)
    assert measures.average_order_value(empty).first()["average_order_value"] is None
    assert measures.top_category(empty).first()["top_category"] is None
    assert measures.headline_figures(empty).first()["top_category"] is None
    assert dimensions.dim_date(frames["fact"].limit(0)).count() == 0
    assert reports.daily_sales(frames["fact"].limit(0)).count() == 0


def test_calendar_is_gap_free_over_whole_years(frames):
    cal = dimensions.dim_date(frames["fact"])
    assert cal.count() == 365 + 366
    feb29 = cal.where(F.col("date") == dt.date(2024, 2, 29)).first()
    assert (feb29["month_name"], feb29["quarter"], feb29["year_month"]) == ("February", 1, "2024-02")


def test_product_pairs_count_baskets_once(spark):
    # Made-up baskets: b1 repeats a line, b3 is a large basket split over buckets.
    rows = [("b1", "x", "y"), ("b1", "x", "y"), ("b1", "y", "y"), ("b2", "x", "y"), ("b2", "y", "y")]
    items = [(t, p) for t, p, _ in rows] + [("b3", f"q{i:03d}") for i in range(30)] + [("b3", "x"), ("b3", "y")]
    clean = spark.createDataFrame(items, "transaction_id string, product_id string")
    small = {(r[0], r[1]): r[2] for r in baskets.product_pairs_bought_together(clean, 2, large_basket=5, spread=4).collect()}
    assert small == {("x", "y"): 3}
    everything = baskets.product_pairs_bought_together(clean, 1, large_basket=5, spread=4)
    assert everything.count() == (32 * 31) // 2


def test_quoted_fields_and_field_counts(spark):
    # Made-up upload lines, one per rule.
    texts = [
        'u1,c1,"p,1",s1,1,2.5,2024-01-01',
        'u2,c1,"p ""x""",s1,1,2.5,2024-01-01',
        "u3,c1,p1,s1,1,2.5",
        "u4,c1,p1,s1,1,2.5,2024-01-01,extra",
        SALES_CSV_HEADER,
        "u5,c1,p1,s1,2.0,2.5,2024-01-01",
        "u6,c1,p1,s1,1,NaN,2024-01-01",
        "u7,c1,p1,s1, 3 ,1e1,2024-01-01",
        "u8,c1,,s1,1,1,2024-01-01",
    ]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], CSV_LINE_SCHEMA)
    kept = {r["transaction_id"]: r for r in lines.parse_sales_lines(df).collect()}
    assert set(kept) == {"u1", "u2", "u7"}
    assert kept["u1"]["product_id"] == "p,1"
    assert kept["u2"]["product_id"] == 'p "x"'
    assert kept["u7"]["revenue"] == pytest.approx(30)
    reasons = {r["line_number"]: r["reason"] for r in lines.rejected_lines(df).collect()}
    assert reasons == {2: "field_count", 3: "field_count", 4: "header", 5: "bad_quantity",
                       6: "bad_price", 8: "missing_product"}


def test_conflicting_dimension_key_fails(spark):
    # Made-up customers: c1 appears twice with different cities, c2 twice identically.
    rows = [("c1", "A", "Oslo", "Gold"), ("c1", "A", "Lima", "Gold"),
            ("c2", "B", "Rome", "Basic"), ("c2", "B", "Rome", "Basic"), (None, "N", "X", "Y")]
    customers = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    with pytest.raises(DimensionKeyError):
        dimensions.dim_customer(customers)
    ok = dimensions.dim_customer(customers.where(F.col("customer_id") == "c2"))
    assert ok.count() == 1
    report = {r["key"]: (r["row_count"], r["distinct_rows"]) for r in
              dimensions.repeated_keys(customers, "customer_id", "customer").collect()}
    assert report == {"c1": (2, 2), "c2": (2, 1)}


def _brute_force_pairs(items, min_baskets):
    baskets = {}
    for t, p in items:
        if t is not None and p is not None:
            baskets.setdefault(t, set()).add(p)
    counts = {}
    for products in baskets.values():
        ordered = sorted(products)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    return {k: v for k, v in counts.items() if v >= min_baskets}


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_product_pairs_match_brute_force_with_huge_baskets(spark, min_baskets):
    import random

    # Made-up baskets: many small ones, three large ones sharing some products, NULL ids.
    rng = random.Random(11)
    items = []
    for t in range(300):
        for _ in range(rng.randint(1, 5)):
            items.append((f"t{t}", f"p{rng.randint(0, 30):02d}"))
    for h, lo, hi in [("big1", 0, 40), ("big2", 20, 60), ("big3", 35, 45)]:
        items += [(h, f"p{i:02d}") for i in range(lo, hi)] * 2
    items += [(None, "p01"), ("t1", None)]
    clean = spark.createDataFrame(items, "transaction_id string, product_id string")
    got = {(r[0], r[1]): r[2] for r in
           baskets.product_pairs_bought_together(clean, min_baskets, large_basket=8, spread=4).collect()}
    assert got == _brute_force_pairs(items, min_baskets)


def test_product_pairs_are_shuffled_once(spark):
    """Pairs are made where their basket lies, and all counts of them share one shuffle."""
    # Made-up baskets.
    clean = spark.createDataFrame([("b1", "x"), ("b1", "y"), ("b2", "x"), ("b2", "y")], "transaction_id string, product_id string")
    found = baskets.product_pairs_bought_together(clean)
    assert [tuple(r) for r in found.collect()] == [("x", "y", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    made = sum("Generate explode(filter(" in line for line in plan)
    assert 0 < made == sum("Aggregate" in line and "AS _small" in line for line in plan)


def test_hours_can_be_shifted_by_half_an_hour(frames):
    hours = [r["hour_start"] for r in alerts.hourly_sales_drop(frames["fact"], start_time="30 minutes").collect()]
    assert hours == [dt.datetime(2024, 2, 29, 2, 30), dt.datetime(2024, 3, 1, 8, 30)]


def test_cent_totals_do_not_depend_on_partitioning(spark):
    import random

    # Made-up lines whose prices have three decimals, so half-cent totals are common.
    rng = random.Random(5)
    rows = [(f"t{i}", "c1", f"p{i % 7}", "s1", rng.randint(1, 9), rng.randint(1, 99999) / 1000.0,
             "2024-01-01 10:00:00", "Oslo", "Gold", "Tools", "X") for i in range(5000)]
    df = spark.createDataFrame(
        rows, "transaction_id string, customer_id string, product_id string, store_id string, quantity int, "
              "price double, timestamp string, city string, segment string, category string, brand string")
    df = df.withColumn("revenue", F.col("quantity") * F.col("price"))
    results = set()
    for parts in (1, 3, 16):
        out = reports.product_sales(df.repartition(parts)).collect()
        results.add(tuple(sorted((r["product_id"], r["total_revenue"]) for r in out)))
    assert len(results) == 1
