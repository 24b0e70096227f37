"""Dashboard measures: Total Sales, Average Order Value, previous-month sales,
month-over-month growth and Top Category, each under an optional grouping.

Non-additive measures (distinct transactions, the top category) are always
recomputed from the sales lines of each group, never combined from smaller
groups, because one transaction can span several groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cent_total


def month_start(ts: str = "event_timestamp") -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def year_month(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def total_sales(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of price * quantity per group (one row when ``by`` is empty, NULL for no rows)."""
    return sales.groupBy(*by).agg(F.sum(F.col("price") * F.col("quantity")).alias("total_sales"))


def average_order_value(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total sales, exact distinct transactions and their ratio per group.

    The ratio is NULL when a group has no transactions; an empty input gives
    one row of NULL totals and 0 transactions without raising.
    """
    agg = sales.groupBy(*by).agg(
        F.sum("revenue").alias("total_sales"),
        F.count_distinct("transaction_id").alias("transactions"),
    )
    return agg.withColumn(
        "average_order_value", F.try_divide(F.col("total_sales"), F.col("transactions"))
    )


def previous_month_sales(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Monthly totals beside the total of the preceding calendar month.

    Each monthly total is emitted twice, as the current total of its month and
    as the previous total of the next calendar month; one more aggregate then
    folds the two per month. This needs no join and reads the sales once. The
    result has every month that has sales or follows a month with sales: a
    gap month is never skipped, and the month after the last sale appears with
    an empty current total.
    """
    by = list(by)
    monthly = sales.groupBy(*by, month_start().alias("m")).agg(F.sum("revenue").alias("_t"))
    both = monthly.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("m").alias("m"), F.col("_t").alias("cur"),
                         F.lit(None).cast("double").alias("prev")),
                F.struct(F.add_months("m", 1).alias("m"), F.lit(None).cast("double").alias("cur"),
                         F.col("_t").alias("prev")),
            )
        ).alias("_e"),
    )
    folded = both.groupBy(*by, F.col("_e.m").alias("m")).agg(
        F.max("_e.cur").alias("total_sales"), F.max("_e.prev").alias("previous_month_sales")
    )
    return folded.select(*by, year_month(F.col("m")).alias("year_month"), "total_sales",
                         "previous_month_sales")


def growth(current: Column, previous: Column) -> Column:
    """(current, empty as 0, minus previous) / previous; NULL when previous is NULL or 0."""
    return F.try_divide(F.coalesce(current, F.lit(0.0)) - previous, previous)


def sales_growth(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Previous-month sales plus the month-over-month growth ratio (not a percentage)."""
    return previous_month_sales(sales, by).withColumn(
        "sales_growth", growth(F.col("total_sales"), F.col("previous_month_sales"))
    )


def _category_candidates() -> Column:
    return F.struct(
        F.col("_cents").alias("cents"),
        F.col("category").alias("category"),
        F.col("_total").alias("total"),
    )


def _winners(candidates: Column) -> tuple[Column, Column]:
    """Top category text and its unrounded total from an array of per-category candidates.

    Categories tie when their totals are equal at cents; ties are listed in
    code-point order joined with ', '. Both are NULL for an empty array.
    """
    best = F.array_max(F.transform(candidates, lambda c: c["cents"]))
    winners = F.array_sort(F.filter(candidates, lambda c: c["cents"] == best))
    names = F.array_join(F.transform(winners, lambda c: c["category"]), ", ")
    top = F.when(F.size(winners) > 0, names)
    sales_of_first = F.try_element_at(winners, F.lit(1))["total"]
    return top, sales_of_first


def top_category(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The highest-selling category per group, ties listed together.

    Sales are first summed per (group, category). A window over each group's
    category totals (spillable, one row per category) finds the best total at
    cents, and only the tied winners are collected and joined into the text.
    Rows without a category take no part.
    """
    per_category = (
        sales.where(F.col("category").isNotNull())
        .groupBy(*by, "category")
        .agg(
            F.sum("revenue").alias("_total"),
            cent_total(F.col("quantity"), F.col("price")).alias("_cents"),
        )
    )
    cents = F.col("_cents")
    ranked = per_category.withColumn("_best", F.max(cents).over(Window.partitionBy(*by)))
    winners = ranked.where(cents == F.col("_best"))
    grouped = winners.groupBy(*by).agg(F.collect_list(_category_candidates()).alias("_c"))
    top, first_total = _winners(F.col("_c"))
    return grouped.select(*by, top.alias("top_category"), first_total.alias("category_sales"))


def headline_figures(sales: DataFrame) -> DataFrame:
    """Total sales, average order value and top category of all sales in one row.

    One rollup over category yields both the per-category sums and the grand
    totals (with the exact distinct transaction count) in a single pass; a final
    one-row aggregate picks the figures, so no join is needed.
    """
    rolled = sales.rollup("category").agg(
        F.sum("revenue").alias("_total"),
        cent_total(F.col("quantity"), F.col("price")).alias("_cents"),
        F.count_distinct("transaction_id").alias("_transactions"),
        F.grouping_id().alias("_gid"),
    )
    is_grand = F.col("_gid") == 1
    per_category = (F.col("_gid") == 0) & F.col("category").isNotNull()
    figures = rolled.agg(
        F.max(F.when(is_grand, F.col("_total"))).alias("total_sales"),
        F.coalesce(F.max(F.when(is_grand, F.col("_transactions"))), F.lit(0)).alias("_tx"),
        F.collect_list(F.when(per_category, _category_candidates())).alias("_c"),
    )
    top, _ = _winners(F.col("_c"))
    return figures.select(
        "total_sales",
        F.try_divide(F.col("total_sales"), F.col("_tx")).alias("average_order_value"),
        top.alias("top_category"),
    )


def monthly_sales_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Straight-line forecast of the next ``horizon`` calendar months.

    ``monthly`` has ``sales_month`` (yyyy-MM) and ``monthly_revenue``. The line
    y = a + b * x is fitted by ordinary least squares with Spark's regression
    aggregates, x being a running calendar-month number (any origin gives the
    same fitted values, so months after the first sale month are counted from
    year 0). Empty when fewer than two months have sales.
    """
    m = F.to_date(F.concat(F.col("sales_month"), F.lit("-01")))
    x = (F.year(m) * 12 + F.month(m) - 1).cast("double")
    points = monthly.select(m.alias("m"), x.alias("x"), F.col("monthly_revenue").alias("y"))
    fit = points.agg(
        F.regr_intercept("y", "x").alias("a"),
        F.regr_slope("y", "x").alias("b"),
        F.max("x").alias("last_x"),
        F.max("m").alias("last_m"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") >= 2)
    ahead = fit.select("a", "b", "last_x", "last_m",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    return ahead.select(
        year_month(F.add_months("last_m", F.col("k"))).alias("year_month"),
        (F.col("a") + F.col("b") * (F.col("last_x") + F.col("k"))).alias("forecast_sales"),
    )
