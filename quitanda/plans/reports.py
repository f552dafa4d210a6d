"""Reports over the dimensions, staging models and marts.

Grouped counts use map-side partial aggregation; distinct counts are planned by Spark as an
aggregation on (group, value) first, which spreads a hot group over many tasks. Windows (ranks,
previous-period values) run only on aggregated rows. Shares of a grand total divide by a total
computed as a one-row aggregate and attached to each group by a window over the aggregated rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.functions.numeric import exact_mean, growth_pct, percent
from quitanda.functions.text import is_missing_text, lower_strip
from quitanda.functions.timestamps import elapsed_days, key_to_date, parse_timestamp
from quitanda.plans import warehouse
from quitanda.plans.marts import with_purchase_month
from quitanda.plans.staging import delivery_status
from quitanda.sources.raw import POS
from quitanda.sources.tables import cut_lineage


def _ranked_top(groups: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` groups in ``order`` with ``rank`` 1..k (a distributed top-k, then 1..k)."""
    top = groups.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _with_total(groups: DataFrame, count_col: str, total_name: str = "_total") -> DataFrame:
    """Attach the sum of ``count_col`` over all groups (a window over the aggregated rows)."""
    return groups.withColumn(total_name, F.sum(count_col).over(Window.partitionBy()))


def customers_by_state(dim_customers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` states by customers, with each state's share of all customers (2 places)."""
    groups = _with_total(dim_customers.groupBy("customer_state").agg(F.count("*").alias("customer_count")), "customer_count")
    groups = groups.withColumn("percentage", percent(F.col("customer_count"), F.col("_total"), 2, 10))
    top = _ranked_top(groups, [F.desc("customer_count"), F.asc_nulls_last("customer_state")], k)
    return top.select("rank", "customer_state", "customer_count", "percentage")


def category_overview(dim_products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` categories by catalogue size, with mean name length (1 place) and weight (0 places)."""
    groups = (
        dim_products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(
            F.count("*").alias("product_count"),
            exact_mean(F.col("product_name_lenght"), 1, 10, integral=True).alias("avg_name_length"),
            exact_mean(F.col("product_weight_g"), 0, 12, integral=True).alias("avg_weight_grams"),
        )
    )
    top = _ranked_top(groups, [F.desc("product_count"), F.asc("product_category_name")], k)
    return top.select("rank", "product_category_name", "product_count", "avg_name_length", "avg_weight_grams")


def top_cities(dim_customers: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` (city, state) groups by customers, with the share of all customers (2 places)."""
    groups = _with_total(
        dim_customers.groupBy("customer_city", "customer_state").agg(F.count("*").alias("customer_count")),
        "customer_count",
    )
    groups = groups.withColumn("pct_of_total", percent(F.col("customer_count"), F.col("_total"), 2, 10))
    order = [F.desc("customer_count"), F.asc_nulls_last("customer_city"), F.asc_nulls_last("customer_state")]
    return _ranked_top(groups, order, k).select("rank", "customer_city", "customer_state", "customer_count", "pct_of_total")


def seller_performance(stg_orders: DataFrame) -> DataFrame:
    """Per seller: delivered lines, orders, products, revenue, freight and delivery record."""
    st = F.col("delivery_status")
    return stg_orders.groupBy("seller_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_key").alias("products"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
        exact_mean(F.col("delivery_days"), 1, integral=True).alias("avg_delivery_days"),
        F.count_if(st == "On Time").alias("on_time_lines"),
        F.count_if(st == "Late").alias("late_lines"),
        F.min("order_purchase_timestamp").alias("first_sale"),
        F.max("order_purchase_timestamp").alias("last_sale"),
    )


def late_delivery_causes(resolved: DataFrame) -> DataFrame:
    """Per seller: delivered lines, those handed to the carrier after their limit, and late deliveries by where the delay began.

    ``resolved`` holds the lines with their order's times and ``shipping_limit_date`` as text. A hand-over without both
    times is neither late nor in time.
    """
    lines = warehouse.with_all_keys(resolved).where("order_status = 'delivered'")
    late = F.coalesce(delivery_status(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")) == "Late", F.lit(False))
    overdue = F.col("order_delivered_carrier_date") > parse_timestamp(F.col("shipping_limit_date"))
    return lines.groupBy("seller_id").agg(
        F.count("*").alias("lines"),
        F.count_if(overdue).alias("late_handovers"),
        F.count_if(late & overdue).alias("late_by_seller"),
        F.count_if(late & ~overdue).alias("late_by_carrier"),
        F.count_if(late & overdue.isNull()).alias("late_unexplained"),
    )


def order_status_revisions(raw_orders: DataFrame, orders: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Orders whose latest exported status is not the loaded one, with the lines and revenue of the fact that this concerns.

    ``raw_orders`` holds all exported records with ``_pos``; those without a status say nothing. ``orders`` holds the
    record that was loaded for each order.
    """
    told = raw_orders.where(~is_missing_text(F.col("order_status")))
    latest = told.groupBy("order_id").agg(lower_strip(F.max_by("order_status", POS)).alias("latest_status"))
    loaded = orders.select("order_id", F.col("order_status").alias("loaded_status"))
    revised = loaded.join(latest, "order_id").where(~F.col("loaded_status").eqNullSafe(F.col("latest_status")))
    sales = fact_orders.groupBy("order_id").agg(F.count("*").alias("lines"), F.sum("price").cast("decimal(20,2)").alias("revenue"))
    none = {"lines": F.coalesce("lines", F.lit(0).cast("long")), "revenue": F.coalesce("revenue", F.lit(0).cast("decimal(20,2)"))}
    return revised.join(sales, "order_id", "left").select(
        "order_id", "loaded_status", "latest_status", *[c.alias(name) for name, c in none.items()]
    )


def mispriced_lines(fact_orders: DataFrame, dim_products: DataFrame, times: int = 10, least_lines: int = 3) -> DataFrame:
    """Lines priced more than ``times`` above, or below, the median price of their product's lines.

    Lines are counted per product and price first, and the median is read from the running counts: a product that
    holds most lines is no more work than its different prices. Only prices that stand out are joined to the lines.
    """
    prices = fact_orders.groupBy("product_key", "price").agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_key")
    prices = prices.withColumn("upto", F.sum("n").over(product.orderBy("price"))).withColumn("lines", F.sum("n").over(product))
    # The two middle prices, which are one for an odd number of lines.
    lower = F.min(F.when(2 * F.col("upto") >= F.col("lines"), F.col("price"))).over(product)
    upper = F.min(F.when(2 * F.col("upto") > F.col("lines"), F.col("price"))).over(product)
    prices = prices.withColumn("both", lower + upper).where(F.col("lines") >= least_lines)
    odd = prices.where((2 * F.col("price") > times * F.col("both")) | (2 * times * F.col("price") < F.col("both")))
    usual = (F.col("both") * F.lit(Decimal("0.5"))).cast("decimal(11,3)").alias("usual_price")
    lines = fact_orders.select("order_key", "order_id", "product_key", "seller_id", "price")
    found = lines.join(odd.select("product_key", "price", usual), ["product_key", "price"])
    found = found.join(dim_products.select("product_key", "product_id"), "product_key")
    return found.select("order_key", "order_id", "product_id", "seller_id", "price", "usual_price")


def _lines_with_category(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Delivered lines of categorised products with their display category (inner join)."""
    return stg_orders.join(stg_products.select("product_key", "product_category_clean"), "product_key")


def category_performance(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per display category: staged products, sold products, orders, lines and revenue."""
    lines = _lines_with_category(stg_orders, stg_products)
    sales = lines.groupBy("product_category_clean").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("lines"),
        F.sum("price").alias("revenue"),
    )
    sold = stg_orders.select("product_key").distinct().withColumn("_sold", F.lit(True))
    catalogue = (
        stg_products.select("product_key", "product_category_clean")
        .join(sold, "product_key", "left")
        .groupBy("product_category_clean")
        .agg(F.count("*").alias("products"), F.count_if(F.col("_sold").isNotNull()).alias("sold_products"))
    )
    out = catalogue.join(sales, "product_category_clean", "left")
    return out.select(
        "product_category_clean",
        "products",
        "sold_products",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def category_monthly_revenue(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per category and purchase month: orders, lines, revenue and growth over its previous month with sales."""
    lines = with_purchase_month(_lines_with_category(stg_orders, stg_products))
    monthly = lines.groupBy("product_category_clean", "year", "month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )
    prev = F.lag("revenue").over(Window.partitionBy("product_category_clean").orderBy("year", "month"))
    out = monthly.withColumn("prev_revenue", prev)
    return out.select(
        "product_category_clean",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "orders",
        "lines",
        "revenue",
        F.col("prev_revenue").cast("decimal(20,2)"),
        growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct"),
    )


def _lines_with_state(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    return stg_orders.join(stg_customers.select("customer_key", "customer_state"), "customer_key")


def state_monthly_revenue(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per customer state and purchase month: orders, customers, lines and revenue."""
    lines = with_purchase_month(_lines_with_state(stg_orders, stg_customers))
    out = lines.groupBy("customer_state", "year", "month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.count("*").alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.sum("total_amount").cast("decimal(21,2)").alias("revenue_with_freight"),
    )
    return out.select(
        "customer_state",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "orders",
        "customers",
        "lines",
        "revenue",
        "revenue_with_freight",
    )


def state_delivery_performance(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per customer state: lines, on-time and late lines, mean delivery days and on-time share."""
    st = F.col("delivery_status")
    agg = _lines_with_state(stg_orders, stg_customers).groupBy("customer_state").agg(
        F.count("*").alias("lines"),
        F.count_if(st == "On Time").alias("on_time_lines"),
        F.count_if(st == "Late").alias("late_lines"),
        exact_mean(F.col("delivery_days"), 1, integral=True).alias("avg_delivery_days"),
    )
    share = percent(F.col("on_time_lines"), F.col("on_time_lines") + F.col("late_lines"), 1)
    return agg.withColumn("on_time_share_pct", share)


def top_products_by_revenue(fct_product_performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest delivered revenue (ties by product id)."""
    top = _ranked_top(fct_product_performance, [F.desc("total_revenue"), F.asc("product_id")], k)
    return top.select("rank", "product_id", "product_category_clean", "total_revenue", "times_ordered", "performance_category")


def top_customers_by_revenue(fct_customer_metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest delivered revenue (ties by customer id)."""
    top = _ranked_top(fct_customer_metrics, [F.desc("total_revenue"), F.asc("customer_id")], k)
    return top.select("rank", "customer_id", "customer_state", "total_orders", "total_revenue", "customer_segment")


def customer_segment_summary(fct_customer_metrics: DataFrame) -> DataFrame:
    """Per frequency segment: customers, revenue, revenue per customer and share of customers."""
    agg = _with_total(
        fct_customer_metrics.groupBy("customer_segment").agg(
            F.count("*").alias("customers"), F.sum("total_revenue").cast("decimal(22,2)").alias("revenue")
        ),
        "customers",
    )
    per_customer = F.round(F.try_divide(F.col("revenue"), F.col("customers").cast("decimal(20,0)")), 2)
    return agg.select(
        "customer_segment",
        "customers",
        "revenue",
        per_customer.cast("decimal(20,2)").alias("revenue_per_customer"),
        percent(F.col("customers"), F.col("_total"), 2, 10).alias("customer_share_pct"),
    )


def performance_tier_summary(fct_product_performance: DataFrame) -> DataFrame:
    """Per performance tier: products, revenue and share of products."""
    agg = _with_total(
        fct_product_performance.groupBy("performance_category").agg(
            F.count("*").alias("products"), F.sum("total_revenue").cast("decimal(22,2)").alias("revenue")
        ),
        "products",
    )
    return agg.select(
        "performance_category", "products", "revenue", percent(F.col("products"), F.col("_total"), 2, 10).alias("product_share_pct")
    )


def weight_size_matrix(fct_product_performance: DataFrame) -> DataFrame:
    """Per (weight class, size class): products, sold products and revenue."""
    return fct_product_performance.groupBy("weight_category", "size_category").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("times_ordered") > 0).alias("sold_products"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def order_value_summary(stg_orders: DataFrame) -> DataFrame:
    """One row per delivered order: lines, revenue, freight, total and distinct products."""
    return stg_orders.groupBy("order_id").agg(
        F.min("customer_key").alias("customer_key"),
        F.min("order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.count("*").alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
        F.sum("total_amount").cast("decimal(21,2)").alias("total"),
        F.count_distinct("product_key").alias("distinct_products"),
    )


def basket_size_distribution(stg_orders: DataFrame) -> DataFrame:
    """Delivered orders per line count, with each count's share of all delivered orders."""
    per_order = stg_orders.groupBy("order_id").agg(F.count("*").alias("lines_per_order"))
    dist = _with_total(per_order.groupBy("lines_per_order").agg(F.count("*").alias("orders")), "orders")
    return dist.select(
        F.col("lines_per_order").cast("long"), "orders", percent(F.col("orders"), F.col("_total"), 2, 10).alias("share_pct")
    )


def delivery_days_histogram(stg_orders: DataFrame) -> DataFrame:
    """Delivered lines and orders per whole delivery-day count (null is its own row)."""
    return stg_orders.groupBy("delivery_days").agg(
        F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders")
    )


def late_deliveries_report(stg_orders: DataFrame) -> DataFrame:
    """Delivered orders with at least one Late line, and how many whole days late they arrived."""
    late = stg_orders.where(F.col("delivery_status") == "Late")
    agg = late.groupBy("order_id").agg(
        F.min("customer_key").alias("customer_key"),
        F.min("order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.min("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
        F.min("order_delivered_customer_date").alias("order_delivered_customer_date"),
        F.count("*").alias("late_lines"),
    )
    days = elapsed_days(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    return agg.select(
        "order_id",
        "customer_key",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "order_delivered_customer_date",
        days.alias("days_late"),
        "late_lines",
    )


def approval_latency_by_month(stg_orders: DataFrame) -> DataFrame:
    """Per purchase month, at order grain: orders, mean and longest approval wait, orders never approved."""
    orders = with_purchase_month(stg_orders).groupBy("year", "month", "order_id").agg(
        F.min("approval_hours").alias("approval_hours")
    )
    h = F.col("approval_hours")
    out = orders.groupBy("year", "month").agg(
        F.count("*").alias("orders"),
        exact_mean(h, 2).alias("avg_approval_hours"),
        F.max(h).alias("max_approval_hours"),
        F.count_if(h.isNull()).alias("orders_without_approval"),
    )
    return out.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "orders",
        "avg_approval_hours",
        F.col("max_approval_hours").cast("decimal(12,2)"),
        "orders_without_approval",
    )


def weekday_order_profile(stg_orders: DataFrame) -> DataFrame:
    """Delivered orders, lines and revenue per ISO day of week of purchase."""
    d = key_to_date(F.col("order_date_key"))
    lines = stg_orders.withColumns({"day_of_week": (F.weekday(d) + 1).cast("int"), "day_name": F.date_format(d, "EEEE")})
    agg = lines.groupBy("day_of_week").agg(
        F.min("day_name").alias("day_name"),
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )
    return agg.select(
        "day_of_week", "day_name", (F.col("day_of_week") >= 6).alias("is_weekend"), "orders", "lines", "revenue"
    )


def quarterly_revenue(stg_orders: DataFrame) -> DataFrame:
    """Per calendar quarter: orders, customers, revenue and growth over the previous quarter with sales."""
    d = key_to_date(F.col("order_date_key"))
    lines = stg_orders.withColumns({"year": F.year(d), "quarter": F.quarter(d)})
    agg = lines.groupBy("year", "quarter").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )
    prev = F.lag("revenue").over(Window.orderBy("year", "quarter"))
    out = agg.withColumn("prev_revenue", prev)
    return out.select(
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        "orders",
        "customers",
        "revenue",
        F.col("prev_revenue").cast("decimal(20,2)"),
        growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct"),
    )


def _customer_months(stg_orders: DataFrame) -> DataFrame:
    """Distinct (customer, purchase month) pairs with the customer's first purchase month."""
    month = F.trunc(F.col("order_purchase_timestamp"), "month")
    active = stg_orders.select("customer_key", month.alias("active_month")).distinct()
    first = stg_orders.groupBy("customer_key").agg(F.trunc(F.min("order_purchase_timestamp"), "month").alias("cohort_month"))
    return active.join(first, "customer_key")


def cohort_retention(stg_orders: DataFrame) -> DataFrame:
    """Per cohort (month of first purchase) and months since: active customers and retention share."""
    cm = _customer_months(stg_orders)
    months_since = (
        (F.year("active_month") - F.year("cohort_month")) * 12 + F.month("active_month") - F.month("cohort_month")
    ).cast("int")
    counts = cm.groupBy("cohort_month", months_since.alias("months_since")).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    out = counts.withColumn("cohort_size", size)
    return out.select(
        F.col("cohort_month").cast("date"),
        "months_since",
        "customers",
        F.col("cohort_size").cast("long"),
        percent(F.col("customers"), F.col("cohort_size"), 2, 10).alias("retention_pct"),
    )


def customer_state_cohort_retention(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """As :func:`cohort_retention`, for the customers of each state."""
    cm = _customer_months(stg_orders).join(stg_customers.select("customer_key", "customer_state"), "customer_key")
    since = F.months_between(F.trunc("active_month", "month"), F.trunc("cohort_month", "month")).cast("int").alias("months_since")
    counts = cm.groupBy("customer_state", F.col("cohort_month").cast("date"), since).agg(F.count("*").alias("customers"))
    first = F.max(F.when(F.col("months_since") == 0, F.col("customers")))
    size = first.over(Window.partitionBy("customer_state", "cohort_month"))  # a row for each month
    return counts.withColumn("cohort_size", size).withColumn("retention_pct", percent(F.col("customers"), F.col("cohort_size"), 2, 10))


def new_vs_returning_monthly(stg_orders: DataFrame) -> DataFrame:
    """Per purchase month: active customers split into first-time and returning."""
    cm = _customer_months(stg_orders)
    is_new = F.col("active_month") == F.col("cohort_month")
    out = cm.groupBy(F.year("active_month").alias("year"), F.month("active_month").alias("month")).agg(
        F.count_if(is_new).alias("new_customers"), F.count_if(~is_new).alias("returning_customers")
    )
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "new_customers", "returning_customers")


def repurchase_gaps(stg_orders: DataFrame) -> DataFrame:
    """For every repeat order of a customer: its place in the customer's sequence and days since the previous one.

    Orders are sequenced by (purchase time, order id). A window over a whole customer would put a
    customer with a third of all orders into one task, so each customer's orders are cut into
    hour blocks: orders are numbered inside their block, and a small per-block table (one row per
    customer and hour with orders) supplies each block's offset and the last order before it.
    """
    orders = stg_orders.groupBy("customer_key", "order_id").agg(F.min("order_purchase_timestamp").alias("ts"))
    orders = cut_lineage(orders)  # read several times
    orders = orders.withColumn("_blk", F.date_trunc("hour", F.col("ts")))
    in_block = Window.partitionBy("customer_key", "_blk").orderBy("ts", "order_id")
    numbered = orders.select(
        "customer_key",
        "order_id",
        "ts",
        "_blk",
        F.row_number().over(in_block).alias("_rn"),
        F.lag("order_id").over(in_block).alias("_prev_id"),
        F.lag("ts").over(in_block).alias("_prev_ts"),
    )
    blocks = orders.groupBy("customer_key", "_blk").agg(
        F.count("*").alias("_n"), F.max(F.struct("ts", "order_id")).alias("_last")
    )
    across = Window.partitionBy("customer_key").orderBy("_blk")
    blocks = blocks.select(
        "customer_key",
        "_blk",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.lag("_last").over(across).alias("_before"),
    )
    seq = numbered.join(blocks, ["customer_key", "_blk"])
    prev_id = F.coalesce(F.col("_prev_id"), F.col("_before.order_id"))
    prev_ts = F.coalesce(F.col("_prev_ts"), F.col("_before.ts"))
    out = seq.select(
        "customer_key",
        "order_id",
        (F.col("_off") + F.col("_rn")).cast("long").alias("order_seq"),
        prev_id.alias("prev_order_id"),
        elapsed_days(prev_ts, F.col("ts")).alias("gap_days"),
    )
    return out.where(F.col("order_seq") > 1)


def freight_share_by_category(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per display category: lines, revenue, freight and freight as a share of revenue (2 places)."""
    agg = _lines_with_category(stg_orders, stg_products).groupBy("product_category_clean").agg(
        F.count("*").alias("lines"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
    )
    return agg.withColumn(
        "freight_share_pct", percent(F.col("freight"), F.col("revenue"), 2, 12, integral=False)
    )


def weekend_split(dim_date: DataFrame) -> DataFrame:
    """Calendar days by Weekend or Weekday, with each kind's share of all days (2 places)."""
    kinds = dim_date.groupBy(F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday").alias("day_type")).agg(
        F.count("*").alias("day_count")
    )
    with_total = _with_total(kinds, "day_count")
    return with_total.select(
        "day_type", "day_count", percent(F.col("day_count"), F.col("_total"), 2, 10).alias("percentage")
    ).orderBy(F.desc("day_count"))


def seller_monthly_revenue(stg_orders: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, orders, revenue and growth over the seller's previous month with sales."""
    monthly = with_purchase_month(stg_orders).groupBy("seller_id", "year", "month").agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
    )
    # Aggregated rows only: at most one row per seller and month.
    prev = F.lag("revenue").over(Window.partitionBy("seller_id").orderBy("year", "month"))
    out = monthly.withColumn("prev_revenue", prev)
    return out.select(
        "seller_id",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "lines",
        "orders",
        "revenue",
        F.col("prev_revenue").cast("decimal(20,2)"),
        growth_pct(F.col("revenue"), F.col("prev_revenue")).alias("growth_pct"),
    )


def category_delivery_performance(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per display category: lines, on-time and late lines, mean delivery days and on-time share."""
    st = F.col("delivery_status")
    agg = _lines_with_category(stg_orders, stg_products).groupBy("product_category_clean").agg(
        F.count("*").alias("lines"),
        F.count_if(st == "On Time").alias("on_time_lines"),
        F.count_if(st == "Late").alias("late_lines"),
        exact_mean(F.col("delivery_days"), 1, integral=True).alias("avg_delivery_days"),
    )
    share = percent(F.col("on_time_lines"), F.col("on_time_lines") + F.col("late_lines"), 1)
    return agg.withColumn("on_time_share_pct", share)
