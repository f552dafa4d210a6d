"""Approximate answers where an estimate within a stated error is enough.

Spark's sketches merge map-side like any partial aggregate, so each query is one pass with a
shuffle of small per-partition sketches instead of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quitanda.plans.marts import with_purchase_month

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside a 5% error bound.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_monthly_unique_customers(stg_orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per purchase month with lines: exact lines and an estimate of distinct customers."""
    monthly = with_purchase_month(stg_orders).groupBy("year", "month").agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("unique_customers_estimate"),
    )
    return monthly.select(F.col("year").cast("int"), F.col("month").cast("int"), "lines", "unique_customers_estimate")


def approx_delivery_days_quantiles(stg_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per purchase month: lines with delivery days, and their approximate 50th, 90th and 99th percentiles."""
    lines = with_purchase_month(stg_orders).where(F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    monthly = lines.groupBy("year", "month").agg(F.count("*").alias("lines"), q.alias("q"))
    return monthly.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "lines",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_sellers(stg_orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all delivered lines, with their line counts.

    Counting lines per seller is a partial aggregation whose shuffle carries one row per seller
    and map task, so the counts here are exact at the cost a sketch would have; the threshold is
    applied to them against the total of the same aggregate.
    """
    per_seller = stg_orders.groupBy("seller_id").agg(F.count("*").alias("lines_estimate"))
    # One row per seller: the grand total is a window over the aggregated rows.
    total = F.sum("lines_estimate").over(Window.partitionBy())
    return (
        per_seller.withColumn("_total", total)
        .where(F.col("lines_estimate") * F.lit(1.0) >= F.lit(share) * F.col("_total"))
        .select("seller_id", F.col("lines_estimate").cast("long"))
    )

