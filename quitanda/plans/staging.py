"""Staging models: display-ready customers, categorised products and delivered order lines.

Each model is a single projection (plus a filter) over one warehouse table, so Spark fuses it
into the scan's whole-stage code. ``as_of`` is the build time stamped on every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.functions.numeric import size_class, weight_class
from quitanda.functions.text import title_case
from quitanda.functions.timestamps import elapsed_days, elapsed_hours
from quitanda.sources.raw import ORDER_TIMESTAMPS

# Lower-case state codes of the home state and of the three largest states.
HOME_STATE = "sp"
TOP_STATES = ("sp", "rj", "mg")


def stg_customers(dim_customers: DataFrame, as_of: Column) -> DataFrame:
    """City in title case, state upper-cased, and two never-null flags tested on the lower-case state."""
    state = F.col("customer_state")
    return dim_customers.select(
        "customer_key",
        "customer_id",
        title_case(F.col("customer_city")).alias("customer_city"),
        F.upper(state).alias("customer_state"),
        "customer_zip_code_prefix",
        F.coalesce(state == F.lit(HOME_STATE), F.lit(False)).alias("is_sao_paulo"),
        F.coalesce(state.isin(*TOP_STATES), F.lit(False)).alias("is_top_3_state"),
        as_of.alias("updated_at"),
    )


def stg_products(dim_products: DataFrame, as_of: Column) -> DataFrame:
    """Products with a category: display category, package volume, weight and size classes."""
    volume = F.col("product_length_cm").cast("long") * F.col("product_height_cm").cast("long") * F.col(
        "product_width_cm"
    ).cast("long")
    return (
        dim_products.where(F.col("product_category_name").isNotNull())
        .withColumn("product_volume_cm3", volume)
        .select(
            "product_key",
            "product_id",
            title_case(F.replace(F.col("product_category_name"), F.lit("_"), F.lit(" "))).alias(
                "product_category_clean"
            ),
            "product_category_name",
            "product_name_lenght",
            "product_description_lenght",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
            "product_volume_cm3",
            weight_class(F.col("product_weight_g")).alias("weight_category"),
            size_class(F.col("product_volume_cm3")).alias("size_category"),
            as_of.alias("updated_at"),
        )
    )


def delivery_status(delivered: Column, estimated: Column) -> Column:
    """Null when undelivered; On Time when delivered by the estimate; else Late (no estimate included)."""
    return F.when(delivered.isNull(), F.lit(None).cast("string")).when(delivered <= estimated, "On Time").otherwise(
        "Late"
    )


def is_staged() -> Column:
    """Tells the fact's delivered lines, which :func:`stg_orders` keeps."""
    return F.col("order_status") == "delivered"


def stg_orders(fact_orders: DataFrame, as_of: Column, more: tuple[str, ...] = ()) -> DataFrame:
    """Delivered lines with total amount, delivery days, delivery status and approval hours, and the columns ``more``."""
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return fact_orders.where(is_staged()).select(
        "order_key",
        "order_id",
        "customer_key",
        "product_key",
        "order_date_key",
        "order_item_id",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_amount"),
        "order_status",
        "seller_id",
        *ORDER_TIMESTAMPS,
        elapsed_days(purchase, delivered).alias("delivery_days"),
        delivery_status(delivered, F.col("order_estimated_delivery_date")).alias("delivery_status"),
        elapsed_hours(purchase, F.col("order_approved_at")).alias("approval_hours"),
        as_of.alias("updated_at"),
        *more,
    )
