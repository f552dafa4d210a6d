"""Marts: customer lifetime metrics, product performance and monthly revenue with growth.

Distinct order counts are taken at order grain: lines are first aggregated per order (a shuffle
spread evenly over order ids), then per customer, product or month with map-side partial
aggregation, so a customer, product or month holding a third of all lines never lands whole in
one task. Windows run only over aggregated rows (months).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.functions.numeric import exact_mean, frequency_segment, growth_pct, percent, performance_tier
from quitanda.functions.timestamps import elapsed_days, key_to_date, month_name, month_start


def order_grain(stg_orders: DataFrame, keys: list[str]) -> DataFrame:
    """Per order (and ``keys``): sums and counts from which per-line means are rebuilt exactly."""
    st = F.col("delivery_status")
    return stg_orders.groupBy(*keys, "order_id").agg(
        F.count("*").alias("lines"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum("total_amount").alias("total_sum"),
        F.count("total_amount").alias("total_n"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
        F.sum("delivery_days").alias("days_sum"),
        F.count("delivery_days").alias("days_n"),
        F.count_if(st == "On Time").alias("on_time"),
        F.count_if(st == "Late").alias("late"),
        F.min("order_purchase_timestamp").alias("first_ts"),
        F.max("order_purchase_timestamp").alias("last_ts"),
    )


def order_totals(stg_orders: DataFrame) -> DataFrame:
    """One row per order, without its id, from which both the customer and the monthly mart are made.

    All lines of an order have its customer and date.
    """
    return order_grain(stg_orders, ["customer_key", "order_date_key"]).drop("order_id")


def _mean(sum_col: str, n_col: str, scale: int, integral: bool = False) -> Column:
    # Money sums are narrowed back to decimal(21,2) so the quotient keeps 19 fractional digits.
    total = F.sum(sum_col).cast("decimal(20,0)" if integral else "decimal(21,2)")
    mean = F.try_divide(total, F.sum(n_col).cast("decimal(20,0)"))
    return F.round(mean, scale).cast(f"decimal(12,{scale})")


def fct_customer_metrics(stg_orders: DataFrame, stg_customers: DataFrame, as_of: Column) -> DataFrame:
    """One row per customer with a delivered line: value, freight, delivery record, tenure, segment."""
    return customer_metrics(order_grain(stg_orders, ["customer_key"]), stg_customers, as_of)


def customer_metrics(per_order: DataFrame, stg_customers: DataFrame, as_of: Column) -> DataFrame:
    """:func:`fct_customer_metrics` from one row per order."""
    agg = per_order.groupBy("customer_key").agg(
        F.count("*").alias("total_orders"),
        F.sum("lines").alias("total_items_purchased"),
        F.sum("price_sum").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("total_sum").cast("decimal(21,2)").alias("total_amount_with_freight"),
        _mean("price_sum", "price_n", 2).alias("avg_order_value"),
        _mean("total_sum", "total_n", 2).alias("avg_total_with_freight"),
        F.sum("freight_sum").cast("decimal(20,2)").alias("total_freight_paid"),
        _mean("freight_sum", "freight_n", 2).alias("avg_freight_per_order"),
        _mean("days_sum", "days_n", 1, integral=True).alias("avg_delivery_days"),
        F.sum("on_time").alias("on_time_deliveries"),
        F.sum("late").alias("late_deliveries"),
        F.min("first_ts").alias("first_order_date"),
        F.max("last_ts").alias("last_order_date"),
    )
    joined = stg_customers.join(agg, "customer_key", "inner")
    return joined.select(
        "customer_key",
        "customer_id",
        "customer_city",
        "customer_state",
        "is_sao_paulo",
        "is_top_3_state",
        "total_orders",
        "total_items_purchased",
        "total_revenue",
        "total_amount_with_freight",
        "avg_order_value",
        "avg_total_with_freight",
        "total_freight_paid",
        "avg_freight_per_order",
        "avg_delivery_days",
        "on_time_deliveries",
        "late_deliveries",
        "first_order_date",
        "last_order_date",
        elapsed_days(F.col("first_order_date"), F.col("last_order_date")).alias("customer_lifetime_days"),
        frequency_segment(F.col("total_orders")).alias("customer_segment"),
        percent(F.col("on_time_deliveries"), F.col("total_orders"), 1).alias("on_time_pct"),
        as_of.alias("updated_at"),
    )


def fct_product_performance(stg_orders: DataFrame, stg_products: DataFrame, as_of: Column) -> DataFrame:
    """One row per staged product, sold or not: sales, price range, delivery time and tier."""
    agg = stg_orders.groupBy("product_key").agg(
        F.count_distinct("order_id").alias("times_ordered"),
        F.sum("order_item_id").cast("long").alias("total_units_sold"),
        F.sum("price").alias("total_revenue"),
        exact_mean(F.col("price"), 2).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean(F.col("delivery_days"), 1, integral=True).alias("avg_delivery_days"),
        F.min("order_purchase_timestamp").alias("first_sale_date"),
        F.max("order_purchase_timestamp").alias("last_sale_date"),
    )
    joined = stg_products.join(agg, "product_key", "left")
    times = F.coalesce(F.col("times_ordered"), F.lit(0)).cast("long")
    return joined.select(
        "product_key",
        "product_id",
        "product_category_clean",
        "product_category_name",
        "weight_category",
        "size_category",
        "product_weight_g",
        "product_volume_cm3",
        times.alias("times_ordered"),
        F.coalesce(F.col("total_units_sold"), F.lit(0)).cast("long").alias("total_units_sold"),
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        "avg_price",
        F.col("min_price").cast("decimal(10,2)").alias("min_price"),
        F.col("max_price").cast("decimal(10,2)").alias("max_price"),
        "avg_delivery_days",
        "first_sale_date",
        "last_sale_date",
        performance_tier(times).alias("performance_category"),
        as_of.alias("updated_at"),
    )


def with_purchase_month(rows: DataFrame) -> DataFrame:
    """Add the calendar ``year`` and ``month`` of each row's date key."""
    d = key_to_date(F.col("order_date_key"))
    return rows.withColumns({"year": F.year(d), "month": F.month(d)})


MONTHLY_COLUMNS = (
    "year",
    "month",
    "month_name",
    "month_date",
    "total_orders",
    "total_items",
    "unique_customers",
    "total_revenue",
    "total_with_freight",
    "avg_order_value",
    "avg_delivery_days",
    "on_time_count",
    "late_count",
    "on_time_pct",
    "prev_month_revenue",
    "revenue_growth_pct",
    "updated_at",
)


def fct_monthly_revenue(stg_orders: DataFrame, as_of: Column) -> DataFrame:
    """One row per purchase month with lines; growth over the previous month with sales."""
    return monthly_revenue(order_grain(with_purchase_month(stg_orders), ["year", "month", "customer_key"]), as_of)


def monthly_revenue(per_order: DataFrame, as_of: Column) -> DataFrame:
    """:func:`fct_monthly_revenue` from one row per order with its ``year`` and ``month``."""
    monthly = per_order.groupBy("year", "month").agg(
        F.count("*").alias("total_orders"),
        F.sum("lines").alias("total_items"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.sum("price_sum").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("total_sum").cast("decimal(21,2)").alias("total_with_freight"),
        _mean("price_sum", "price_n", 2).alias("avg_order_value"),
        _mean("days_sum", "days_n", 1, integral=True).alias("avg_delivery_days"),
        F.sum("on_time").alias("on_time_count"),
        F.sum("late").alias("late_count"),
    )
    # One row per month: the window over all months runs in one task on a tiny table.
    prev = F.lag("total_revenue").over(Window.orderBy("year", "month"))
    first_day = month_start(F.col("year"), F.col("month"))
    return monthly.withColumn("prev_month_revenue", prev).select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        month_name(first_day).alias("month_name"),
        first_day.alias("month_date"),
        "total_orders",
        "total_items",
        "unique_customers",
        "total_revenue",
        "total_with_freight",
        "avg_order_value",
        "avg_delivery_days",
        "on_time_count",
        "late_count",
        percent(F.col("on_time_count"), F.col("total_orders"), 1).alias("on_time_pct"),
        F.col("prev_month_revenue").cast("decimal(20,2)"),
        growth_pct(F.col("total_revenue"), F.col("prev_month_revenue")).alias("revenue_growth_pct"),
        as_of.alias("updated_at"),
    )
