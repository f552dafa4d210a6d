"""Jobs over a folder of raw exports: each takes ``(spark, raw_dir)`` and returns a DataFrame.

``raw_dir`` holds ``raw_customers.parquet``, ``raw_products.parquet``, ``raw_orders.parquet`` and
``raw_order_items.parquet``. Every job reads the whole tables; nothing is sampled or capped
except where a top-k report limits its output by design.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.operators import profiling
from quitanda.operators.keys import dense_keys
from quitanda.plans import churn, cleaning, customers, forecast, incremental, marts, pipeline, reports, sketches, staging, warehouse
from quitanda.plans.context import Lineage
from quitanda.plans.cube import sales_cube
from quitanda.sources.raw import read_raw
from quitanda.streaming import jobs as streams
from quitanda.sources.tables import cut_lineage, output_root, read_table, replace_table, stored_copy, temporary_copies

Job = Callable[[SparkSession, str], DataFrame]


def _without_copies(job: Job) -> Job:
    """``job`` with its copies of intermediate tables deleted at its end, for jobs whose result does not read them."""

    @wraps(job)
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        with temporary_copies(spark):
            return job(spark, raw_dir)

    return run


def _stored_result(job: Job) -> Job:
    """``job`` with its result stored, so that the larger copies of intermediate tables can be deleted at its end."""
    return _without_copies(wraps(job)(lambda spark, raw_dir: cut_lineage(job(spark, raw_dir))))


# ---------------------------------------------------------------------------------------------
# Cleaning. Each job also writes its table as a CSV folder, and a report of what it removed and filled.


def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One typed row per order: policy applied, timestamps parsed, first row per id, status tidied."""
    return pipeline.clean_table(Lineage(spark, raw_dir), "orders", output_root(spark, raw_dir, "clean"))


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per customer with lower-cased, stripped city and state."""
    return pipeline.clean_table(Lineage(spark, raw_dir), "customers", output_root(spark, raw_dir, "clean"))


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per product with missing measures filled or the rows dropped."""
    return pipeline.clean_table(Lineage(spark, raw_dir), "products", output_root(spark, raw_dir, "clean"))


def clean_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines without missing values, exact repeats or negative prices."""
    return pipeline.clean_table(Lineage(spark, raw_dir), "order_items", output_root(spark, raw_dir, "clean"))


def missing_value_policy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw table and column: rows and missing values at its turn, the action, the fill value."""
    lin = Lineage(spark, raw_dir)
    return _policy_frame(spark, lin, exact=True)


def _policy_frame(spark: SparkSession, lin: Lineage, exact: bool) -> DataFrame:
    from quitanda.operators.missing import plan_missing_policies

    tables = ("customers", "products", "orders", "order_items")
    if exact:
        policies = lin.policies
    else:
        raws = {t: (lin.raw(t), cleaning.data_columns(lin.raw(t))) for t in tables}
        policies = plan_missing_policies(raws, median="approx")
    frames = [_decisions_frame(lin.raw(t), f"raw_{t}", policies[t]) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _decisions_frame(raw: DataFrame, table_name: str, policy) -> DataFrame:
    """The policy's decisions as rows, attached to a one-row aggregate of the table it was planned on."""
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(d.column).alias("column_name"),
            F.lit(d.ordinal).cast("int").alias("ordinal"),
            F.lit(d.rows_at_turn).cast("long").alias("rows_at_turn"),
            F.lit(d.missing_at_turn).cast("long").alias("missing_at_turn"),
            F.lit(d.action).alias("action"),
            F.lit(d.fill_value).cast("double").alias("fill_value"),
        )
        for d in policy.decisions
    ]
    return raw.agg(F.count("*").alias("_n")).select(F.inline(F.array(*entries)))


def approx_median_fill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fill values of the median-filled columns, computed with ``percentile_approx``."""
    lin = Lineage(spark, raw_dir)
    policy = _policy_frame(spark, lin, exact=False)
    return policy.where(F.col("action") == "fill_median").select("table_name", "column_name", "fill_value")


def outlier_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean, sample σ, mean + 3σ and the count above it for each numeric column of the cleaned lines."""
    items = Lineage(spark, raw_dir).cleaned_items.data()
    return cleaning.outlier_report(items, ["order_item_id", "price", "freight_value"])


def cleaning_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and missing cells entering and leaving every cleaning step of the four tables."""
    from quitanda.operators.missing import missing_cells

    lin = Lineage(spark, raw_dir)
    counts = []
    for table in ("orders", "customers", "products", "order_items"):
        cleaned = lin.cleaned(table)
        frames = [("", lin.raw(table))] + cleaned.stages
        for idx, (step, df) in enumerate(frames):
            cols = cleaning.data_columns(df)
            counts.append(
                df.agg(F.count("*").alias("rows"), missing_cells(df, cols).alias("missing")).select(
                    F.lit(table).alias("table_name"), F.lit(idx).alias("step_no"), F.lit(step).alias("step"), "*"
                )
            )
    stacked = counts[0]
    for c in counts[1:]:
        stacked = stacked.unionByName(c)
    # A dozen rows: each step's input is the previous stage's output.
    w = Window.partitionBy("table_name").orderBy("step_no")
    paired = stacked.select(
        "table_name",
        "step_no",
        "step",
        F.lag("rows").over(w).alias("rows_in"),
        F.col("rows").alias("rows_out"),
        F.lag("missing").over(w).alias("missing_in"),
        F.col("missing").alias("missing_out"),
    )
    return paired.where(F.col("step_no") > 0).select(
        "table_name",
        F.col("step_no").cast("int"),
        "step",
        F.col("rows_in").cast("long"),
        F.col("rows_out").cast("long"),
        F.col("missing_in").cast("long"),
        F.col("missing_out").cast("long"),
    )


# ---------------------------------------------------------------------------------------------
# Warehouse. Each job writes its table, and returns it as written.


def _written(df: DataFrame, root: str, name: str) -> DataFrame:
    path = os.path.join(root, name)
    replace_table(df, path)
    return read_table(df.sparkSession, path)


def load_dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension: cleaned customers with dense keys in export order."""
    return _written(Lineage(spark, raw_dir).dim_customers, output_root(spark, raw_dir, "load"), "dim_customers")


def load_dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension: cleaned products with dense keys and integer measures."""
    return _written(Lineage(spark, raw_dir).dim_products, output_root(spark, raw_dir, "load"), "dim_products")


@_without_copies
def load_fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line-grain order fact with resolved customer, product and date keys.

    The cleaned tables are written as CSV and parsed again strictly. The dimensions are written before the fact, and
    the number of lines without each key as ``unresolved_keys``.
    """
    root = output_root(spark, raw_dir, "load")
    lin = Lineage(spark, raw_dir)
    pipeline.export_cleaned_csv(lin, os.path.join(root, "cleaned"))
    pipeline.load_cleaned_csv(lin, os.path.join(root, "cleaned"))
    for name in ("dim_customers", "dim_products", "dim_date"):
        _written(getattr(lin, name), root, name)
    _written(warehouse.unresolved_key_audit(lin.resolved_lines), root, "unresolved_keys")
    return _written(lin.fact_orders, root, "fact_orders")


@_stored_result
def unresolved_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned lines that cannot resolve each key, before the fact drops them."""
    return warehouse.unresolved_key_audit(Lineage(spark, raw_dir).resolved_lines)


@_without_copies
def unresolved_lines_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The cleaned lines the fact drops, with the reasons."""
    lines = warehouse.unresolved_lines(Lineage(spark, raw_dir).resolved_lines)
    return _written(lines, output_root(spark, raw_dir, "load"), "unresolved_lines")


# ---------------------------------------------------------------------------------------------
# Staging and marts


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers with display-cased city and state and two home-state flags."""
    return _written(Lineage(spark, raw_dir).stg_customers, output_root(spark, raw_dir, "models"), "stg_customers")


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Categorised products with display category, volume, weight and size classes."""
    return _written(Lineage(spark, raw_dir).stg_products, output_root(spark, raw_dir, "models"), "stg_products")


@_without_copies
def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered lines with total amount, delivery days and status, and approval hours."""
    return _written(Lineage(spark, raw_dir).stg_orders, output_root(spark, raw_dir, "models"), "stg_orders")


@_without_copies
def fct_customer_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer with a delivered line: lifetime value, delivery record, tenure, segment."""
    return _written(pipeline.materialize_cleaning(Lineage(spark, raw_dir)).fct_customer_metrics, output_root(spark, raw_dir, "models"), "fct_customer_metrics")


@_without_copies
def fct_product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per staged product: sales, price range, delivery time and performance tier."""
    return _written(pipeline.materialize_cleaning(Lineage(spark, raw_dir)).fct_product_performance, output_root(spark, raw_dir, "models"), "fct_product_performance")


@_without_copies
def fct_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase month: orders, customers, revenue, delivery record and growth."""
    return _written(pipeline.materialize_cleaning(Lineage(spark, raw_dir)).fct_monthly_revenue, output_root(spark, raw_dir, "models"), "fct_monthly_revenue")


# ---------------------------------------------------------------------------------------------
# Reports over dimensions, staging models and marts


def customers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top 10 customer states by customers, with each state's share."""
    return reports.customers_by_state(Lineage(spark, raw_dir).dim_customers)


def category_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top 10 categories by catalogue size, with mean name length and weight."""
    return reports.category_overview(Lineage(spark, raw_dir).dim_products)


def top_cities(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top 15 (city, state) groups by customers, with each group's share."""
    return reports.top_cities(Lineage(spark, raw_dir).dim_customers)


@_stored_result
def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: delivered sales, orders, products, freight and delivery record."""
    return reports.seller_performance(Lineage(spark, raw_dir).stg_orders)


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: whether late deliveries began with a late hand-over to the carrier or with the carrier."""
    return reports.late_delivery_causes(Lineage(spark, raw_dir).lines_with_keys)


@_stored_result
def order_status_revisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose latest exported status is not the one the warehouse loaded, with the revenue this puts in doubt."""
    lin = Lineage(spark, raw_dir)
    return reports.order_status_revisions(lin.raw("orders"), lin.cleaned_orders.df, lin.fact_orders)


@_stored_result
def mispriced_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines priced more than ten times above or below what their product usually costs."""
    lin = Lineage(spark, raw_dir)
    return reports.mispriced_lines(lin.fact_orders, lin.dim_products)


@_stored_result
def category_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per display category: catalogue size, products sold, orders, lines and revenue."""
    lin = Lineage(spark, raw_dir)
    return reports.category_performance(lin.stg_orders, lin.stg_products)


@_stored_result
def category_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue per display category with growth over its previous month with sales."""
    lin = Lineage(spark, raw_dir)
    return reports.category_monthly_revenue(lin.stg_orders, lin.stg_products)


@_stored_result
def state_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly delivered orders, customers and revenue per customer state."""
    lin = Lineage(spark, raw_dir)
    return reports.state_monthly_revenue(lin.stg_orders, lin.stg_customers)


@_stored_result
def state_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery record per customer state."""
    lin = Lineage(spark, raw_dir)
    return reports.state_delivery_performance(lin.stg_orders, lin.stg_customers)


@_stored_result
def top_products_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 10 products with the highest delivered revenue."""
    return reports.top_products_by_revenue(Lineage(spark, raw_dir).fct_product_performance)


@_stored_result
def top_customers_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 10 customers with the highest delivered revenue."""
    return reports.top_customers_by_revenue(Lineage(spark, raw_dir).fct_customer_metrics)


@_stored_result
def customer_segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, revenue and share per frequency segment."""
    return reports.customer_segment_summary(Lineage(spark, raw_dir).fct_customer_metrics)


@_stored_result
def performance_tier_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products and revenue per performance tier."""
    return reports.performance_tier_summary(Lineage(spark, raw_dir).fct_product_performance)


@_stored_result
def weight_size_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products, sold products and revenue per weight and size class."""
    return reports.weight_size_matrix(Lineage(spark, raw_dir).fct_product_performance)


def order_value_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per delivered order: lines, revenue, freight and total."""
    return reports.order_value_summary(Lineage(spark, raw_dir).delivered_lines)


@_stored_result
def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered orders per number of lines."""
    return reports.basket_size_distribution(Lineage(spark, raw_dir).stg_orders)


@_stored_result
def delivery_days_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered lines per whole delivery-day count."""
    return reports.delivery_days_histogram(Lineage(spark, raw_dir).stg_orders)


@_stored_result
def late_deliveries_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered orders that arrived after the promised date, with days late."""
    return reports.late_deliveries_report(Lineage(spark, raw_dir).stg_orders)


@_stored_result
def approval_latency_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase month: how long delivered orders waited for payment approval."""
    return reports.approval_latency_by_month(Lineage(spark, raw_dir).stg_orders)


@_stored_result
def weekday_order_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered orders and revenue by day of week of purchase."""
    return reports.weekday_order_profile(Lineage(spark, raw_dir).stg_orders)


@_stored_result
def quarterly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered revenue per calendar quarter with growth."""
    return reports.quarterly_revenue(Lineage(spark, raw_dir).stg_orders)


@_stored_result
def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cohorts of first purchase and how many buy again in later months."""
    return reports.cohort_retention(Lineage(spark, raw_dir).stg_orders)


def repurchase_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days between each repeat customer's consecutive delivered orders."""
    return reports.repurchase_gaps(Lineage(spark, raw_dir).delivered_lines)


@_stored_result
def freight_share_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freight as a share of price per display category."""
    lin = Lineage(spark, raw_dir)
    return reports.freight_share_by_category(lin.stg_orders, lin.stg_products)


@_stored_result
def seller_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller and purchase month: delivered lines, orders, revenue and growth."""
    return reports.seller_monthly_revenue(Lineage(spark, raw_dir).stg_orders)


@_stored_result
def category_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery record per display category."""
    lin = Lineage(spark, raw_dir)
    return reports.category_delivery_performance(lin.stg_orders, lin.stg_products)


@_stored_result
def customer_state_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cohorts of first purchase per customer state, and how many buy again in later months."""
    lin = Lineage(spark, raw_dir)
    return reports.customer_state_cohort_retention(lin.stg_orders, lin.stg_customers)


def dashboard_sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered sales by month, customer state and product category, with every subtotal."""
    lin = Lineage(spark, raw_dir)
    return sales_cube(lin.delivered_lines, lin.stg_customers, lin.stg_products)


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every buyer's recency, frequency and revenue, each with a score from 1 to 5."""
    lin = Lineage(spark, raw_dir)
    return customers.rfm_scores(lin.delivered_lines, lin.stg_customers)


def churn_training_set(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What was known of each customer at every month's start, and whether they bought again within 90 days."""
    lin = Lineage(spark, raw_dir)
    return customers.churn_training_set(lin.delivered_lines, lin.stg_customers)


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every address that a customer was exported with, in versions."""
    lin = Lineage(spark, raw_dir)
    return customers.address_history(lin.policies["customers"].apply(lin.raw("customers")))


@_stored_result
def new_vs_returning_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase month: first-time and returning customers."""
    return reports.new_vs_returning_monthly(Lineage(spark, raw_dir).stg_orders)


# ---------------------------------------------------------------------------------------------
# Profiling of the raw exports

_RAW_KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
}


def raw_profile_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw table and column: type, rows, missing values and distinct values.

    The shapes, the range of purchase times, surplus rows and numbered issues are written beside it.
    """
    root = output_root(spark, raw_dir, "profile")
    written = {name: _written(df, root, name) for name, df in profile_raw_exports(spark, raw_dir).items()}
    return written["columns"]


def profile_raw_exports(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The full profile of the raw exports: column profiles, shapes, the purchase-time range
    (as text), surplus rows and the numbered quality issues."""
    columns = shapes = None
    for table in ("customers", "products", "orders", "order_items"):
        raw = read_raw(spark, raw_dir, table, with_position=False)
        part = profiling.column_profile(raw, f"raw_{table}")
        columns = part if columns is None else columns.unionByName(part)
        shape = profiling.shape(raw, f"raw_{table}")
        shapes = shape if shapes is None else shapes.unionByName(shape)
    orders = read_raw(spark, raw_dir, "orders", with_position=False)
    return {
        "columns": columns,
        "shapes": shapes,
        "purchase_range": profiling.column_range(orders, "order_purchase_timestamp"),
        "duplicates": duplicate_report(spark, raw_dir),
        "issues": profile_quality_issues(spark, raw_dir),
    }


def duplicate_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Surplus rows per raw table, by whole row and by natural key."""
    out = None
    for table, keys in _RAW_KEYS.items():
        raw = read_raw(spark, raw_dir, table, with_position=False)
        by_row = profiling.surplus_rows(raw).select(F.lit("row").alias("_by"), "rows", "surplus")
        by_key = profiling.surplus_rows(raw, keys).select(F.lit("key").alias("_by"), "rows", "surplus")
        # Two one-row aggregates stacked, then folded into one row.
        part = by_row.unionByName(by_key).agg(
            F.max("rows").cast("long").alias("row_count"),
            F.max(F.when(F.col("_by") == "row", F.col("surplus"))).cast("long").alias("duplicate_rows"),
            F.max(F.when(F.col("_by") == "key", F.col("surplus"))).cast("long").alias("duplicate_keys"),
        ).select(
            F.lit(f"raw_{table}").alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            "row_count",
            "duplicate_rows",
            "duplicate_keys",
        )
        out = part if out is None else out.unionByName(part)
    return out


def unparsed_dates_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Timestamp texts in the order export that cleaning cannot convert, with their rows."""
    return cleaning.unparsed_dates(read_raw(spark, raw_dir, "orders", with_position=False))


def repeat_customer_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct customers in the raw orders, those with two or more rows, and the largest count."""
    counts = profiling.value_counts(read_raw(spark, raw_dir, "orders", with_position=False), "customer_id", "n")
    return counts.agg(
        F.count("*").alias("distinct_customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"),
        F.max("n").cast("long").alias("max_orders"),
    )


def order_status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per raw order status text, compared exactly; the most frequent first."""
    raw = read_raw(spark, raw_dir, "orders", with_position=False)
    return profiling.value_counts(raw, "order_status", "order_count").orderBy(F.desc("order_count"), "order_status")


def profile_quality_issues(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Numbered data-quality issues in the raw orders and products."""
    from quitanda.operators.missing import missing_cells

    orders = read_raw(spark, raw_dir, "orders", with_position=False)
    products = read_raw(spark, raw_dir, "products", with_position=False)
    text_dates = any(
        ("timestamp" in f.name or "date" in f.name) and f.dataType.simpleString() == "string" for f in orders.schema.fields
    )
    o = orders.agg(missing_cells(orders, orders.columns).alias("n")).select(F.lit("orders").alias("_t"), "n")
    p = products.agg(missing_cells(products, products.columns).alias("n")).select(F.lit("products").alias("_t"), "n")
    # Two one-row counts stacked, then folded into one row.
    both = o.unionByName(p).agg(
        F.max(F.when(F.col("_t") == "orders", F.col("n"))).alias("m"),
        F.max(F.when(F.col("_t") == "products", F.col("n"))).alias("pm"),
    )
    issues = F.array(
        F.when(F.lit(text_dates), F.lit("Date columns stored as text(need conversion)")),
        F.when(F.col("m") > 0, F.concat(F.lit("Missing values in orders: "), F.col("m").cast("string"), F.lit(" cells"))),
        F.when(F.col("pm") > 0, F.concat(F.lit("Missing values in products: "), F.col("pm").cast("string"), F.lit(" cells"))),
    )
    kept = F.filter(issues, lambda x: x.isNotNull())
    return both.select(F.posexplode(kept).alias("pos", "issue")).select(
        (F.col("pos") + 1).cast("int").alias("issue_no"), "issue"
    )


def raw_referential_integrity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows whose order, product or customer reference has no parent row."""
    items = read_raw(spark, raw_dir, "order_items", with_position=False)
    orders = read_raw(spark, raw_dir, "orders", with_position=False)
    products = read_raw(spark, raw_dir, "products", with_position=False)
    customers = read_raw(spark, raw_dir, "customers", with_position=False)
    rels = [
        ("raw_order_items", "order_id", "raw_orders", items, orders, "order_id"),
        ("raw_order_items", "product_id", "raw_products", items, products, "product_id"),
        ("raw_orders", "customer_id", "raw_customers", orders, customers, "customer_id"),
    ]
    out = None
    for child_t, col, parent_t, child, parent, pcol in rels:
        part = profiling.orphans(child, col, parent, pcol).select(
            F.lit(child_t).alias("child_table"),
            F.lit(col).alias("child_column"),
            F.lit(parent_t).alias("parent_table"),
            F.col("orphan_rows").cast("long"),
            F.col("orphan_keys").cast("long"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------------------------
# Nightly build: cleaned files, warehouse, models, constraints and data tests


def export_cleaned_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the four cleaned tables as CSV folders and report the rows read back from each."""
    lin = Lineage(spark, raw_dir)
    return pipeline.export_cleaned_csv(lin, os.path.join(output_root(spark, raw_dir, "export_cleaned_csv"), "cleaned"))


@_stored_result
def check_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of the warehouse schema's constraints in the tables the load would write."""
    lin = pipeline.materialize_cleaning(Lineage(spark, raw_dir))
    tables, money = pipeline.build_star_schema(lin)
    return pipeline.constraint_report(tables, money)


@_without_copies
def build_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the raw exports and write the star schema; one row per written table."""
    lin = pipeline.materialize_cleaning(Lineage(spark, raw_dir))
    return pipeline.build_warehouse(lin, os.path.join(output_root(spark, raw_dir, "build_warehouse"), "warehouse"))


@_without_copies
def build_models(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the staging models and marts from the warehouse; one row per written model."""
    root = output_root(spark, raw_dir, "build_models")
    wh_dir = os.path.join(root, "warehouse")
    pipeline.build_warehouse(pipeline.materialize_cleaning(Lineage(spark, raw_dir)), wh_dir).collect()
    return pipeline.build_models(spark, wh_dir, os.path.join(root, "models"))


@_stored_result
def quality_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 33 declared data tests over dimensions, staging models and marts."""
    lin = pipeline.materialize_cleaning(Lineage(spark, raw_dir))
    tables, _ = pipeline.build_star_schema(lin)
    stamp = lin.as_of
    stg_orders = staging.stg_orders(tables["fact_orders"], stamp)  # a filter and a few columns more than the stored fact
    orders = stored_copy(marts.order_totals(stg_orders))
    stg_customers = staging.stg_customers(tables["dim_customers"], stamp)
    stg_products = staging.stg_products(tables["dim_products"], stamp)
    models = {
        "dim_customers": tables["dim_customers"],
        "dim_products": tables["dim_products"],
        "stg_customers": stg_customers,
        "stg_products": stg_products,
        "stg_orders": stg_orders,
        "fct_customer_metrics": stored_copy(marts.customer_metrics(orders, stg_customers, stamp)),
        "fct_product_performance": stored_copy(marts.fct_product_performance(stg_orders, stg_products, stamp)),
        "fct_monthly_revenue": stored_copy(marts.monthly_revenue(marts.with_purchase_month(orders), stamp)),
    }
    return pipeline.quality_suite(models)


def nightly_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw exports to cleaned files, warehouse, models and data tests; returns the test results."""
    return pipeline.nightly_refresh(spark, raw_dir, output_root(spark, raw_dir, "nightly_refresh"))


@_without_copies
def warehouse_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the warehouse and models, publish them under their names for SQL, and list all their columns."""
    root = output_root(spark, raw_dir, "warehouse_catalog")
    wh_dir, models_dir = os.path.join(root, "warehouse"), os.path.join(root, "models")
    pipeline.build_warehouse(pipeline.materialize_cleaning(Lineage(spark, raw_dir)), wh_dir).collect()
    pipeline.build_models(spark, wh_dir, models_dir).collect()
    pipeline.publish(spark, wh_dir, models_dir)
    return pipeline.data_dictionary(spark)


@_stored_result
def row_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per entity from raw export through cleaning, warehouse and staging."""
    return pipeline.row_reconciliation(pipeline.materialize_cleaning(Lineage(spark, raw_dir)))


# ---------------------------------------------------------------------------------------------
# Forecasts


def category_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines that each category is expected to sell in the next three months, with the error on held-out months."""
    lin = Lineage(spark, raw_dir)
    return forecast.demand_forecast(forecast.monthly_lines(lin.delivered_lines, lin.stg_products))


@_stored_result
def churn_prediction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer, the probability of no order in the next 90 days, with the model's quality on held-out customers."""
    lin = pipeline.materialize_cleaning(Lineage(spark, raw_dir))
    return churn.churn_prediction(customers.churn_training_set(lin.delivered_lines, lin.stg_customers, with_open=True))


# ---------------------------------------------------------------------------------------------
# Estimates


@_stored_result
def approx_monthly_unique_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct delivered-order customers per purchase month (within 5%)."""
    return sketches.approx_monthly_unique_customers(Lineage(spark, raw_dir).stg_orders)


@_stored_result
def approx_delivery_days_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per purchase month."""
    return sketches.approx_delivery_days_quantiles(Lineage(spark, raw_dir).stg_orders)


@_stored_result
def approx_heavy_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers holding at least 1% of delivered lines, with their line counts."""
    return sketches.heavy_sellers(Lineage(spark, raw_dir).stg_orders)


# ---------------------------------------------------------------------------------------------
# Incremental loads, with the purchases before mid-2018 as the first batch and the rest as the second

INCREMENTAL_CUTOFF = dt.datetime(2018, 7, 1)


@_without_copies
def incremental_fact_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the fact with the first batch of lines, then append the second (twice: the repeat adds nothing)."""
    lin = Lineage(spark, raw_dir)
    first, second = incremental.purchase_before(incremental.fact_lines(lin.resolved_lines), INCREMENTAL_CUTOFF)
    table = os.path.join(output_root(spark, raw_dir, "incremental"), "fact_orders")
    for batch in (first, second, second):
        incremental.append_fact_batch(spark, table, batch)
    return incremental.read_batched_table(spark, table).select(*warehouse.FACT_COLUMNS)


def upsert_dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the customer dimension from the first half of the export, then merge the second half (twice)."""
    raw = read_raw(spark, raw_dir, "customers")
    half = -(-raw.count() // 2)
    ranked = dense_keys(raw, "_rank")
    first = ranked.where(F.col("_rank") <= half).drop("_rank")
    second = ranked.where(F.col("_rank") > half).drop("_rank")
    table = os.path.join(output_root(spark, raw_dir, "incremental"), "dim_customers")
    for batch in (first, second, second):
        incremental.merge_customers(spark, table, cleaning.clean_customers(batch).df)
    return read_table(spark, table)


@_without_copies
def incremental_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keep the monthly revenue mart current over two batches of staged lines."""
    lin = Lineage(spark, raw_dir)
    fact = warehouse.build_fact_orders(lin.resolved_lines, more=("product_id",))
    lines = staging.stg_orders(fact, lin.as_of, more=("product_id",))
    first, second = incremental.purchase_before(lines, INCREMENTAL_CUTOFF)
    root = output_root(spark, raw_dir, "incremental")
    lines_table, mart_table = os.path.join(root, "monthly_lines"), os.path.join(root, "fct_monthly_revenue")
    for batch in (first, second):
        incremental.refresh_monthly_revenue(spark, lines_table, mart_table, batch, dt.datetime.now().replace(microsecond=0))
    return incremental.read_monthly_mart(spark, mart_table)


# ---------------------------------------------------------------------------------------------
# Streams over the raw export folder


def streaming_order_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders as a stream: first row per order id wins, status tidied, timestamps parsed."""
    root = os.path.join(output_root(spark, raw_dir, "streaming"), "order_dedup_state")
    return streams.order_dedup(spark, raw_dir, root)


def streaming_order_lines_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines as a stream: incomplete, negative-price and repeated rows dropped."""
    root = os.path.join(output_root(spark, raw_dir, "streaming"), "order_lines_state")
    return streams.order_lines_ingest(spark, raw_dir, root)


def streaming_fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines kept current from the four export streams, each written once its order, customer and product are known."""
    return streams.fact_orders(spark, raw_dir, os.path.join(output_root(spark, raw_dir, "streaming"), "fact_orders"))


def streaming_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered revenue per purchase month kept from the order and line streams."""
    return streams.monthly_revenue(spark, raw_dir, os.path.join(output_root(spark, raw_dir, "streaming"), "monthly_revenue"))


def streaming_daily_order_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct orders per purchase date from the order stream, late rows included."""
    return streams.daily_order_counts(
        spark, raw_dir, os.path.join(output_root(spark, raw_dir, "streaming"), "daily_order_counts")
    )
