"""Forecast of the lines that each product category sells in the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.functions.timestamps import key_to_date
from quitanda.sources.tables import cut_lineage

#: Weights to try for the newest month in a category's level and trend. (1, 0) means "same as last month".
LEVEL_WEIGHTS, TREND_WEIGHTS = (0.1, 0.2, 0.35, 0.5, 0.75, 1.0), (0.0, 0.1, 0.3)
#: What is left of a trend after each further month.
DAMPING = 0.8


def monthly_lines(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """``category, first_month, series``: lines sold in every month from the category's first sale on, zeros included.

    All series end with the last whole month: the month of the newest purchase counts only if that was on its last day.
    """
    day = key_to_date(F.col("order_date_key"))
    by_product = stg_orders.groupBy("product_key", F.trunc(day, "month").alias("month")).agg(F.count("*").alias("n"), F.max(day).alias("newest"))
    by_product = cut_lineage(by_product)
    end = by_product.agg(F.date_sub(F.trunc(F.date_add(F.max("newest"), 1), "month"), 1).alias("end"))  # one row
    sold = by_product.join(stg_products.select("product_key", F.col("product_category_clean").alias("category")), "product_key")
    sold = sold.groupBy("category", "month").agg(F.sum("n").cast("double").alias("n"))
    sold = sold.join(F.broadcast(end), F.col("month") <= F.col("end"))
    # A category has one entry for each month, so its list is short however much it sells.
    lists = sold.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"), F.min("month").alias("first_month"), F.max("end").alias("end")
    )
    months = F.sequence("first_month", "end", F.expr("interval 1 month"))
    return lists.select("category", "first_month", F.transform(months, lambda m: F.coalesce(F.col("by_month")[m], F.lit(0.0))).alias("series"))


def _smoothed(series: Column, held_out: Column) -> Column:
    """Level and trend after the last month, and the absolute errors of all one-month forecasts made on the way."""
    zero = F.lit(0.0)
    start = F.struct(series[0].alias("level"), zero.alias("trend"), zero.alias("fitted"), zero.alias("judged"), F.lit(0).alias("at"))

    def step(s: Column, y: Column) -> Column:
        expected = F.greatest(s["level"] + DAMPING * s["trend"], zero)
        level = expected + F.col("level_weight") * (y - expected)
        trend = DAMPING * s["trend"] + F.col("trend_weight") * (level - s["level"] - DAMPING * s["trend"])
        miss, late = F.abs(y - expected), s["at"] >= F.size(series) - held_out
        return F.struct(
            level.alias("level"),
            trend.alias("trend"),
            (s["fitted"] + F.when(late, zero).otherwise(miss)).alias("fitted"),
            (s["judged"] + F.when(late, miss).otherwise(zero)).alias("judged"),
            (s["at"] + 1).alias("at"),
        )

    return F.aggregate(series, start, step)


def demand_forecast(monthly: DataFrame, months: int = 3, held_out: int = 6) -> DataFrame:
    """Expected lines per category in each of the next ``months``, by exponential smoothing with a damped trend.

    The weights are those with the smallest error over all categories, each counted by its share of its own sales, in
    the months before the last ``held_out``. ``mean_error`` is the mean absolute error of one-month forecasts in the
    held-out months, which had no part in that choice, and ``last_month_error`` that of "same as last month". A category
    with fewer than two months has neither.
    """
    weights = [F.struct(F.lit(a).alias("level_weight"), F.lit(b).alias("trend_weight")) for a in LEVEL_WEIGHTS for b in TREND_WEIGHTS]
    tried = monthly.select("*", F.inline(F.array(*weights)))
    judged = F.least(F.lit(held_out), F.size("series") - 1)
    tried = cut_lineage(tried.withColumn("_judged", judged).withColumn("_s", _smoothed(F.col("series"), F.col("_judged"))))
    sales = F.aggregate("series", F.lit(0.0), lambda a, y: a + y)
    errors = tried.groupBy("level_weight", "trend_weight").agg(F.sum(F.col("_s.fitted") / sales).alias("error"))
    best = errors.agg(F.min_by(F.struct("level_weight", "trend_weight"), F.struct("error", "level_weight", "trend_weight")).alias("best"))
    naive = tried.where("level_weight = 1 AND trend_weight = 0").select("category", F.col("_s.judged").alias("_naive"))
    chosen = tried.join(F.broadcast(best), F.struct("level_weight", "trend_weight") == F.col("best")).join(naive, "category")
    ahead = chosen.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead"))
    grown = F.col("_s.trend") * DAMPING * (1 - F.pow(F.lit(DAMPING), F.col("ahead"))) / (1 - DAMPING)
    n = F.when(F.col("_judged") > 0, F.col("_judged"))
    return ahead.select(
        "category",
        F.add_months("first_month", F.size("series") + F.col("ahead") - 1).alias("month"),
        F.round(F.greatest(F.col("_s.level") + grown, F.lit(0.0)), 1).alias("expected_lines"),
        F.round(F.col("_s.judged") / n, 2).alias("mean_error"),
        F.round(F.col("_naive") / n, 2).alias("last_month_error"),
    )
