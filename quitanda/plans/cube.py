"""Delivered sales by month, customer state and product category, with every subtotal."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.functions.timestamps import key_to_date
from quitanda.sources.tables import cut_lineage

DIMENSIONS = ("month", "customer_state", "product_category_clean")


def sales_cube(stg_orders: DataFrame, stg_customers: DataFrame, stg_products: DataFrame) -> DataFrame:
    """One row for each combination of values of the three dimensions, each of them kept or summed over (null).

    An order has one month and one customer, and a customer one state. So lines shrink to one row per order and
    category first; orders, lines and money of all levels are sums over that. Customers are counted once for each
    choice of month and category, and added up over states. No line is copied for each level.
    """
    lines = stg_orders.join(stg_customers.select("customer_key", "customer_state"), "customer_key")
    lines = lines.join(stg_products.select("product_key", "product_category_clean"), "product_key")
    month = F.trunc(key_to_date(F.col("order_date_key")), "month").alias("month")
    sums = [F.sum(c).alias(c) for c in ("lines", "revenue", "freight")]
    by_category = cut_lineage(
        lines.groupBy("order_id", "customer_key", month, "customer_state", "product_category_clean").agg(
            F.count("*").alias("lines"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
        )
    )
    by_order = by_category.groupBy("order_id", "customer_key", "month", "customer_state").agg(*sums)
    levels = []
    for with_month, with_category in product((True, False), repeat=2):
        kept = ["month"] * with_month + ["customer_state"] + ["product_category_clean"] * with_category
        sales = (by_category if with_category else by_order).groupBy(*kept).agg(F.count("*").alias("orders"), *sums)
        people = by_category.select("customer_key", *kept).distinct().groupBy(*kept).agg(F.count("*").alias("customers"))
        states = sales.join(people, kept)
        others = [c for c in kept if c != "customer_state"]
        together = states.groupBy(*others).agg(*[F.sum(c).alias(c) for c in ("orders", "customers", "lines", "revenue", "freight")])
        levels += [states, together.where("lines > 0")]
    kinds = {"month": "date", "customer_state": "string", "product_category_clean": "string"}
    rows = [x.withColumns({c: F.lit(None).cast(kinds[c]) for c in DIMENSIONS if c not in x.columns}) for x in levels]
    money = [F.col(c).cast("decimal(20,2)").alias(c) for c in ("revenue", "freight")]
    return reduce(DataFrame.unionByName, rows).select(*DIMENSIONS, "orders", "customers", "lines", *money)
