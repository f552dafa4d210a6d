"""Raw CSV exports, empty warehouse tables, the calendar split, and what the plans look like."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from quitanda.operators.dedup import keep_first
from quitanda.plans import cleaning, jobs, reports, warehouse
from quitanda.plans.context import Lineage
from quitanda.sources.raw import read_raw


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_weekend_split_counts_calendar_days(spark):
    rows = {r.day_type: (r.day_count, str(r.percentage)) for r in reports.weekend_split(warehouse.build_dim_date(spark)).collect()}
    assert rows == {"Weekday": (782, "71.35"), "Weekend": (314, "28.65")}


@pytest.mark.parametrize(
    "name",
    ["fct_monthly_revenue", "fct_customer_metrics", "repurchase_gaps", "cohort_retention", "seller_performance", "clean_orders"],
)
def test_plans_have_no_python_functions(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.order_status_counts(spark, sf001))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("order_status" in s and "order_id" not in s for s in read_schemas)
    plan = _plan(jobs.repeat_customer_summary(spark, sf001))
    assert all("order_status" not in s for s in plan.splitlines() if "ReadSchema" in s)


def test_keep_first_collapses_a_hot_key_map_side(spark):
    df = spark.range(0, 20000).select(F.lit("hot").alias("k"), F.col("id").alias("_pos"), (F.col("id") % 7).alias("v"))
    plan = _plan(keep_first(df, ["k"]))
    # Partial aggregation before the shuffle: each map task sends one row for the hot key.
    assert plan.count("Exchange") >= 1 and ("Partial" in plan or "partial_" in plan)
    assert keep_first(df, ["k"]).first()._pos == 0


def test_export_split_over_files_keeps_its_order(spark, sf001, tmp_dir):
    import pyarrow.parquet as pq

    folder = os.path.join(tmp_dir, "split")
    table = pq.read_table(os.path.join(sf001, "raw_customers.parquet"))
    os.makedirs(os.path.join(folder, "raw_customers.parquet"))
    n = table.num_rows
    for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        pq.write_table(table.slice(a, b - a), os.path.join(folder, "raw_customers.parquet", f"part-{i:03d}.parquet"))
    split = warehouse.build_dim_customers(cleaning.clean_customers(read_raw(spark, folder, "customers")).df).drop("_pos")
    whole = warehouse.build_dim_customers(cleaning.clean_customers(read_raw(spark, sf001, "customers")).df).drop("_pos")
    assert split.count() == whole.count()
    assert split.exceptAll(whole).count() == 0


LAZY_JOBS = [
    "clean_orders", "clean_order_items", "load_fact_orders", "unresolved_lines_quarantine", "stg_orders",
    "fct_customer_metrics", "fct_product_performance", "fct_monthly_revenue", "customers_by_state", "top_cities",
    "seller_performance", "category_performance", "category_monthly_revenue", "state_monthly_revenue",
    "top_products_by_revenue", "customer_segment_summary", "basket_size_distribution", "late_deliveries_report",
    "approval_latency_by_month", "quarterly_revenue", "cohort_retention", "repurchase_gaps", "new_vs_returning_monthly",
    "raw_referential_integrity", "duplicate_report", "profile_quality_issues", "cleaning_audit", "row_reconciliation",
    "approx_heavy_sellers",
]


def test_plans_keep_equi_joins_when_nothing_is_broadcast(spark, sf0001):
    # As with large tables on every side: no join may degrade to a cartesian product or nested loops.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        for name in LAZY_JOBS:
            plan = _plan(getattr(jobs, name)(spark, sf0001))
            assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_lines_with_keys_stay_dealt_by_order_for_totals(spark, sf0001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = Lineage(spark, sf0001).delivered_lines
        totals = _plan(lines.groupBy("customer_key", "order_id").agg(F.sum("price")))
        assert totals.count("Exchange hashpartitioning") == _plan(lines.select("customer_key", "order_id", "price")).count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_product_keys_tell_lines_apart_as_well_as_ids(spark, sf001):
    lin = Lineage(spark, sf001)
    by_id = lin.lines_with_keys
    by_key = lin.resolve_lines(lin.dim_customers_pos, lin.dim_products_pos, product_ids=False)
    assert by_key.where("product_key IS NOT NULL AND product_id IS NOT NULL").isEmpty()
    assert by_id.where("missing_product").select("product_id").exceptAll(by_key.where("missing_product").select("product_id")).isEmpty()
    rest = [c for c in by_id.columns if c != "product_id"]
    assert by_key.count() == by_id.count() and by_key.select(rest).exceptAll(by_id.select(rest)).isEmpty()


def test_lines_are_dealt_once_for_repeats_and_their_orders(spark, sf0001):
    lin = Lineage(spark, sf0001)
    lines = lin.cleaned_items.df.join(lin.cleaned_orders.df.drop("_pos").hint("merge"), "order_id", "left")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    # One exchange for the lines and one for the orders.
    assert plan.count("Exchange hashpartitioning") == 2
