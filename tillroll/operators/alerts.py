"""Hourly low-revenue alert rule on the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_revenue(
    sales: DataFrame, ts: str = "event_timestamp", start_time: str | None = None
) -> DataFrame:
    """Revenue per tumbling hour; a sale exactly on the hour opens that hour.

    Hours are UTC clock hours; ``start_time`` (for example "30 minutes") shifts
    them, for a local clock whose offset from UTC is not whole hours.
    """
    window = F.window(ts, "1 hour", startTime=start_time) if start_time else F.window(ts, "1 hour")
    return sales.groupBy(window.alias("w")).agg(
        F.sum("revenue").alias("revenue")
    ).select(
        F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "revenue"
    )


def hourly_sales_drop(
    sales: DataFrame,
    threshold: float = 10000.0,
    fill_gaps: bool = False,
    start_time: str | None = None,
) -> DataFrame:
    """Clock hours whose revenue is strictly below ``threshold``.

    An absolute floor, not a change from the previous hour. By default only
    hours with at least one sale are judged. With ``fill_gaps`` every hour from
    the hour of the first sale to the hour of the last counts, an hour without
    sales as revenue 0: each hour with sales is followed by the empty hours up
    to the next one (``lead`` over the hourly rows, bounded by the time span),
    so the sales are read and aggregated once.
    """
    hours = hourly_revenue(sales, start_time=start_time)
    if fill_gaps:
        one_hour = F.expr("INTERVAL 1 HOUR")
        nxt = F.lead("hour_start").over(Window.orderBy("hour_start"))
        spans = hours.select("*", F.coalesce(nxt - one_hour, F.col("hour_start")).alias("_last"))
        filled = spans.select(
            "hour_start", "revenue",
            F.explode(F.sequence("hour_start", "_last", one_hour)).alias("_h"),
        )
        hours = filled.select(
            F.col("_h").alias("hour_start"),
            (F.col("_h") + one_hour).alias("hour_end"),
            F.when(F.col("_h") == F.col("hour_start"), F.col("revenue")).otherwise(F.lit(0.0)).alias("revenue"),
        )
    return hours.where(F.col("revenue") < F.lit(threshold)).orderBy("hour_start")
