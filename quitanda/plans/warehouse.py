"""The star schema: customer, product and date dimensions and the line-grain order fact.

Surrogate keys are dense (1..n) in export order (see :mod:`quitanda.operators.keys`). The fact
resolves the customer at order grain first (one row per order, so a customer with a third of all
orders never meets a third of all *lines* in one join partition). Lines meet their products while they are
narrow, and their orders last, so that they stay dealt by order for whatever is counted per order.
The date key is arithmetic on the calendar's start, so it needs no join at all.
Skewed product keys are left to adaptive execution's skew-join splitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.functions.timestamps import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    day_name,
    iso_day_of_week,
    month_name,
)
from quitanda.operators.keys import dense_keys
from quitanda.plans.cleaning import first_orders, unique_lines
from quitanda.sources.raw import ORDER_TIMESTAMPS, POS

PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

FACT_COLUMNS = (
    "order_key",
    "order_id",
    "customer_key",
    "product_key",
    "order_date_key",
    "order_item_id",
    "price",
    "freight_value",
    "quantity",
    "order_status",
    "seller_id",
) + ORDER_TIMESTAMPS

# Longest text allowed per column by the warehouse schema, in characters.
TEXT_LIMITS = {
    "dim_customers": {"customer_id": 100, "customer_city": 100, "customer_state": 50},
    "dim_products": {"product_id": 100, "product_category_name": 100},
    "dim_date": {"month_name": 20, "day_name": 20},
    "fact_orders": {"order_id": 100, "order_status": 50, "seller_id": 100},
}
# Money columns are decimal(10,2): magnitudes from 10^8 on do not fit.
MONEY_LIMIT = 10**8


def build_dim_customers(customers: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Cleaned customers with their key in ``keys``, or else numbered 1..n in export order (``_pos`` kept for later use)."""
    keyed = dense_keys(customers, "customer_key") if keys is None else customers.join(keys, "customer_id")
    return keyed.select(
        "customer_key", "customer_id", "customer_city", "customer_state", "customer_zip_code_prefix", POS
    )


def build_dim_products(products: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Cleaned products with their key in ``keys``, or else numbered 1..n in export order; measures rounded to integers, ties to even."""
    keyed = dense_keys(products, "product_key") if keys is None else products.join(keys, "product_id")
    return keyed.select(
        "product_key",
        "product_id",
        "product_category_name",
        *[F.bround(F.col(c), 0).cast("int").alias(c) for c in PRODUCT_MEASURES],
        POS,
    )


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included; key = days since start + 1."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days, 1, max(1, min(8, days // 4096 + 1))).select((F.col("id") + 1).alias("date_key"), d.alias("date"))
    c = F.col("date")
    return base.select(
        F.col("date_key").cast("long"),
        c,
        F.year(c).alias("year"),
        F.quarter(c).alias("quarter"),
        F.month(c).alias("month"),
        month_name(c).alias("month_name"),
        F.dayofmonth(c).alias("day"),
        iso_day_of_week(c).alias("day_of_week"),
        day_name(c).alias("day_name"),
        F.weekofyear(c).alias("week_of_year"),
        (iso_day_of_week(c) >= 6).alias("is_weekend"),
    )


def resolve_lines(
    items: DataFrame,
    orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    repeated: bool = False,
    repeated_lines: bool = False,
    product_ids: bool = True,
) -> DataFrame:
    """Every cleaned line with its order's header and the three keys, null where unresolved.

    Adds ``missing_customer``, ``missing_product`` and ``missing_date`` flags. With ``repeated``, ``orders`` are the parsed
    rows before their repeats are dropped: customers are found first, so that dropping repeats leaves the orders dealt by
    ``order_id``, as the join with the lines needs them. ``repeated_lines`` says the same of ``items`` and their products.
    With ``product_ids`` off, only lines without a product key keep their ``product_id``.
    """
    order_keys = orders.join(dim_customers.select("customer_id", "customer_key"), "customer_id", "left").drop("customer_id")
    if repeated:
        order_keys = first_orders(order_keys)
    lines = items.join(dim_products.select("product_id", "product_key"), "product_id", "left")
    if not product_ids:  # the key tells products apart as well as the id, in a quarter of the space
        lines = lines.withColumn("product_id", F.when(F.col("product_key").isNull(), F.col("product_id")))
    if repeated_lines:
        lines = unique_lines(lines)
    lines = lines.join(order_keys.drop(POS), "order_id", "left")
    lines = lines.withColumn("order_date_key", date_key(F.col("order_purchase_timestamp"), start, end))
    return lines.withColumns(
        {
            "missing_customer": F.col("customer_key").isNull(),
            "missing_product": F.col("product_key").isNull(),
            "missing_date": F.col("order_date_key").isNull(),
        }
    )


def _money(c: Column, strict: bool) -> Column:
    amount = c.try_cast("decimal(10,2)")
    if not strict:
        return amount
    message = F.concat(F.lit("amount does not fit decimal(10,2): "), c.cast("string"))
    return F.when(c.isNotNull() & amount.isNull(), F.raise_error(message).cast("decimal(10,2)")).otherwise(amount)


def with_all_keys(resolved: DataFrame) -> DataFrame:
    """The resolved lines that the fact keeps."""
    return resolved.where(~(F.col("missing_customer") | F.col("missing_product") | F.col("missing_date")))


def fact_rows(resolved: DataFrame, strict: bool = True) -> DataFrame:
    """Lines with all three keys, in the fact's columns but without ``order_key`` (``_pos`` kept).

    An amount too large for its column fails the load. With ``strict`` off it becomes null, for callers
    that check the amounts themselves before they write.
    """
    return with_all_keys(resolved).select(
        "order_id",
        "customer_key",
        "product_id",
        "product_key",
        "order_date_key",
        "order_item_id",
        _money(F.col("price"), strict).alias("price"),
        _money(F.col("freight_value"), strict).alias("freight_value"),
        F.lit(None).cast("int").alias("quantity"),
        "order_status",
        "seller_id",
        *ORDER_TIMESTAMPS,
        POS,
    )


def build_fact_orders(resolved: DataFrame, strict: bool = True, more: tuple[str, ...] = ()) -> DataFrame:
    """Lines with all three keys, numbered 1..n in export order of the lines; ``more`` names further columns to keep."""
    return dense_keys(fact_rows(resolved, strict), "order_key").select(*FACT_COLUMNS, *more, POS)


def unresolved_key_audit(resolved: DataFrame) -> DataFrame:
    """One row: all lines, lines missing each key (overlapping), and lines missing any key."""
    any_missing = F.col("missing_customer") | F.col("missing_product") | F.col("missing_date")
    return resolved.agg(
        F.count("*").alias("lines"),
        F.count_if("missing_customer").alias("missing_customer_key"),
        F.count_if("missing_product").alias("missing_product_key"),
        F.count_if("missing_date").alias("missing_date_key"),
        F.count_if(any_missing).alias("dropped_lines"),
    )


def unresolved_lines(resolved: DataFrame) -> DataFrame:
    """The lines the fact drops, with the reason flags."""
    any_missing = F.col("missing_customer") | F.col("missing_product") | F.col("missing_date")
    return resolved.where(any_missing).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "missing_customer",
        "missing_product",
        "missing_date",
    )


def check_constraints(
    dim_customers: DataFrame, dim_products: DataFrame, dim_date: DataFrame, fact: DataFrame, fact_money: DataFrame
) -> DataFrame:
    """Violations per table and constraint; ``passed`` when there are none.

    ``fact_money`` holds the fact's ``price`` and ``freight_value`` before the decimal cast, so a
    value too large for ``decimal(10,2)`` shows up as a range violation instead of a null.
    All row-level checks of a table (nulls, text lengths) are one aggregation over it; each
    uniqueness test is one grouping and each foreign key one anti-join.
    """
    tables = {
        "dim_customers": (dim_customers, "customer_key", "customer_id"),
        "dim_products": (dim_products, "product_key", "product_id"),
        "dim_date": (dim_date, "date_key", "date"),
        "fact_orders": (fact, "order_key", None),
    }
    parts = []
    for name, (df, pk, nk) in tables.items():
        row_checks = {"pk_not_null": F.col(pk).isNull()}
        if nk:
            row_checks["nk_not_null"] = F.col(nk).isNull()
        if name == "fact_orders":
            row_checks["order_id_not_null"] = F.col("order_id").isNull()
        for col, limit in TEXT_LIMITS[name].items():
            row_checks[f"length_{col}"] = F.char_length(F.col(col)) > limit
        parts.append(_row_check_counts(df, name, row_checks))
        parts.append(_labelled(_dup_rows(df, pk), name, "pk_unique"))
        if nk:
            parts.append(_labelled(_dup_rows(df, nk), name, "nk_unique"))
    for key, parent, pcol in (
        ("customer", dim_customers, "customer_key"),
        ("product", dim_products, "product_key"),
        ("date", dim_date, "date_key"),
    ):
        col = "order_date_key" if key == "date" else pcol
        parts.append(_labelled(_orphans(fact, col, parent, pcol), "fact_orders", f"fk_{key}"))
    parts.append(
        _row_check_counts(
            fact_money,
            "fact_orders",
            {f"range_{c}": F.abs(F.col(c)) >= MONEY_LIMIT for c in ("price", "freight_value")},
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "constraint_name", F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed")
    )


def _row_check_counts(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One aggregation over ``df``: rows meeting each check's condition, as one row per check."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, cond in enumerate(checks.values())])
    entries = [
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.col(f"c{i}").alias("violations"))
        for i, name in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*entries)))


def _labelled(violations: DataFrame, table: str, name: str) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "violations")


def _dup_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-null value occurs more than once."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).count()
    return counts.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("violations"))


def _orphans(child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    keys = parent.select(F.col(pcol).alias(col))
    missing = child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
    return missing.agg(F.count("*").alias("violations"))


def empty_star_schema(spark: SparkSession) -> dict[str, DataFrame]:
    """The four warehouse tables with their schemas and no rows."""
    cal = build_dim_date(spark)
    fact_schema = (
        "order_key bigint, order_id string, customer_key bigint, product_key bigint, order_date_key bigint, "
        "order_item_id int, price decimal(10,2), freight_value decimal(10,2), quantity int, order_status string, "
        "seller_id string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    )
    return {
        "dim_customers": spark.createDataFrame(
            [], "customer_key bigint, customer_id string, customer_city string, customer_state string, customer_zip_code_prefix int"
        ),
        "dim_products": spark.createDataFrame(
            [],
            "product_key bigint, product_id string, product_category_name string, "
            + ", ".join(f"{m} int" for m in PRODUCT_MEASURES),
        ),
        "dim_date": spark.createDataFrame([], cal.schema),
        "fact_orders": spark.createDataFrame([], fact_schema),
    }
