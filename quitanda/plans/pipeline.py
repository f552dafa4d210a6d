"""The nightly build: cleaned CSV folders, the star schema, the models and the data tests.

Every stage replaces its outputs (see :func:`quitanda.sources.tables.replace_table`), so a rerun,
or a restart after a stop at any point, ends with the same tables as one uninterrupted run.
Frames that several outputs share are cut from their lineage into the session's shared
checkpoint folder, so they are computed once and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.operators.missing import missing_cells
from quitanda.operators.quality import DataTest, run_tests
from quitanda.plans import marts, staging, warehouse
from quitanda.plans.cleaning import Cleaned, data_columns, parse_failures
from quitanda.plans.context import Lineage
from quitanda.sources.csv import read_csv_folder, write_csv_folder
from quitanda.sources.raw import POS, read_csv_exports
from quitanda.sources.tables import commit_table, delete_folders, publish_table, read_table, replace_table, stage_table, stored_copy, temporary_copies

WAREHOUSE_TABLES = ("dim_customers", "dim_products", "dim_date", "fact_orders")
MODELS = (
    "stg_customers",
    "stg_products",
    "stg_orders",
    "fct_customer_metrics",
    "fct_product_performance",
    "fct_monthly_revenue",
)
CLEANED_TABLES = ("customers", "products", "orders", "order_items")

# Two-letter codes of the 27 Brazilian federative units, as the customer state test accepts them.
STATE_CODES = (
    "SP RJ MG RS PR SC BA DF GO ES PE CE PA MT MA MS PB RN AL PI SE RO TO AC AM AP RR".split()
)
DELIVERY_STATUSES = ("On Time", "Late")
SEGMENTS = ("One-time", "Occasional", "Frequent")
TIERS = ("Best Seller", "Popular", "Regular", "Slow Moving", "Never Sold")


class ConstraintViolation(RuntimeError):
    """A warehouse table breaks the schema's keys, nullability, references, lengths or ranges."""


def materialize_cleaning(lin: Lineage) -> Lineage:
    """Compute the cleaned customers and products once and continue from stored copies.

    Numbering reads these twice. Cleaned orders and lines have one reader, the join that resolves the lines.
    """
    for table in ("customers", "products"):
        _set_cleaned(lin, table, stored_copy(lin.cleaned(table).df))
    return lin


def _set_cleaned(lin: Lineage, table: str, df: DataFrame) -> None:
    cleaned = lin.cleaned(table)
    attr = "cleaned_items" if table == "order_items" else f"cleaned_{table}"
    lin.__dict__[attr] = Cleaned(cleaned.table, df, cleaned.policy, cleaned.stages)


def export_cleaned_csv(lin: Lineage, target: str, tables=CLEANED_TABLES) -> DataFrame:
    """Write each cleaned table as a CSV folder under ``target``, in export order; check the read-back row counts.

    Returns ``(table_name, rows_written)`` counted from the folders as read back.
    """
    counts = []
    for table in tables:
        df = lin.cleaned(table).df
        path = os.path.join(target, table)
        written = write_csv_folder(df, path)
        back = read_csv_folder(lin.spark, path, df.drop(POS).schema).count()
        if back != written:
            raise RuntimeError(f"{table}: read back {back} rows, wrote {written}")
        counts.append((table, back))
    return lin.spark.createDataFrame(counts, "table_name string, rows_written bigint")


def load_cleaned_csv(lin: Lineage, source: str, tables=CLEANED_TABLES) -> Lineage:
    """Continue from the CSV folders that :func:`export_cleaned_csv` wrote to ``source``.

    Parsing is strict: a timestamp or number that does not parse stops the load.
    """
    for table in tables:
        schema = lin.cleaned(table).df.drop(POS).schema
        _set_cleaned(lin, table, read_csv_folder(lin.spark, os.path.join(source, table), schema, with_position=True))
    return lin


def cleaning_report(cleaned: Cleaned, raw: DataFrame) -> DataFrame:
    """What cleaning did to one table: ``step``, ``column_name`` (null for whole rows), ``measure`` and ``value``.

    Missing cells before and after the missing-value policy, rows that each step removed, and for orders the texts that
    did not parse as timestamps.
    """
    frames, parts = [("raw", raw), *cleaned.stages], []
    for k, (step, df) in enumerate(frames):
        counts = df.agg(F.count("*").alias("rows"), missing_cells(df, data_columns(df)).alias("missing"))
        parts.append(counts.select(F.lit(k).alias("n"), F.lit(step).alias("step"), "rows", "missing"))
    counts = reduce(DataFrame.unionByName, parts).withColumn("before", F.lag("rows").over(Window.orderBy("n")))  # a row per step
    measures = F.array(
        F.struct(F.lit("missing_cells").alias("measure"), F.col("missing").alias("value")),
        F.struct(F.lit("rows_removed").alias("measure"), F.coalesce(F.col("before") - F.col("rows"), F.lit(0)).alias("value")),
    )
    out = counts.where("n < 2 or before is not null").select("step", F.lit(None).cast("string").alias("column_name"), F.inline(measures))
    if cleaned.table == "orders":
        failed = parse_failures(dict(cleaned.stages)["missing"])
        out = out.unionByName(failed.select(F.lit("parse").alias("step"), "column_name", F.lit("unparsed").alias("measure"), F.col("unparsed").alias("value")))
    return out


def clean_table(lin: Lineage, table: str, target: str) -> DataFrame:
    """Clean one table, write it to ``target/cleaned`` as CSV and its report to ``target/cleaning_reports``; returns it."""
    _set_cleaned(lin, table, stored_copy(lin.cleaned(table).df))
    write_csv_folder(lin.cleaned(table).df, os.path.join(target, "cleaned", table))
    replace_table(cleaning_report(lin.cleaned(table), lin.raw(table)), os.path.join(target, "cleaning_reports", table))
    return lin.cleaned(table).data()


def build_star_schema(
    lin: Lineage, store: Callable[[str, DataFrame], DataFrame] = lambda name, df: stored_copy(df)
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four warehouse tables (each stored once, by ``store``) and the fact's money values before the decimal cast."""
    tables = {name: store(name, getattr(lin, name)) for name in ("dim_customers", "dim_products", "dim_date")}
    resolved = lin.resolve_lines(tables["dim_customers"], tables["dim_products"], product_ids=False)
    # Numbering reads the kept lines twice. The fact has product keys, not ids.
    kept = stored_copy(warehouse.with_all_keys(resolved).drop("shipping_limit_date", "product_id"))
    fact = warehouse.build_fact_orders(kept.withColumn("product_id", F.lit(None).cast("string")), strict=False)
    tables["fact_orders"] = store("fact_orders", fact.drop(POS))  # amounts are checked before the write
    return tables, kept.select("price", "freight_value")


def constraint_report(tables: dict[str, DataFrame], fact_money: DataFrame) -> DataFrame:
    return warehouse.check_constraints(
        tables["dim_customers"], tables["dim_products"], tables["dim_date"], tables["fact_orders"], fact_money
    )


def reset_star_schema(spark: SparkSession, target: str) -> None:
    """Replace the four warehouse tables under ``target`` with empty tables of the same schemas."""
    for name, df in warehouse.empty_star_schema(spark).items():
        replace_table(df, os.path.join(target, name))


def build_warehouse(lin: Lineage, target: str) -> DataFrame:
    """Check the star schema's constraints, then put dimensions before the fact in place under ``target``.

    The tables are written once, beside their places, and checked there. Any violation raises
    :class:`ConstraintViolation` naming each failed constraint; what was written is deleted, and the tables in place stay
    as they are. Returns ``(table_name, row_count)`` of the written tables.
    """
    staged: dict[str, str] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        if name == "fact_orders":
            # Files sorted by date key let readers skip row groups on date filters.
            df = df.sortWithinPartitions("order_date_key", "order_key")
        staged[name] = stage_table(df, os.path.join(target, name))
        return lin.spark.read.schema(df.schema).parquet(staged[name])

    try:
        tables, money = build_star_schema(lin, store)
        failed = constraint_report(tables, money).where(~F.col("passed")).collect()
        if failed:
            names = ", ".join(f"{r['table_name']}.{r['constraint_name']} ({r['violations']})" for r in failed)
            raise ConstraintViolation(f"warehouse load stopped: {names}")
        for name in WAREHOUSE_TABLES:
            commit_table(lin.spark, staged[name], os.path.join(target, name))
            del staged[name]
    finally:
        delete_folders(lin.spark, staged.values())
    return table_counts(lin.spark, target, WAREHOUSE_TABLES, "table_name")


def table_counts(spark: SparkSession, root: str, names, label: str) -> DataFrame:
    out = None
    for name in names:
        part = read_table(spark, os.path.join(root, name)).agg(F.count("*").alias("row_count"))
        part = part.select(F.lit(name).alias(label), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, os.path.join(root, n)) for n in names}


def build_models(spark: SparkSession, warehouse_dir: str, target: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Build and write the staging models, then the marts, from the warehouse tables.

    All rows share one ``updated_at``. The marts read the written staging tables, so
    ``stg_orders`` is computed once, and so are the totals of each order. Returns ``(model_name, row_count)``.
    """
    stamp = F.lit(as_of or dt.datetime.now().replace(microsecond=0)).cast("timestamp")
    wh = read_tables(spark, warehouse_dir, WAREHOUSE_TABLES)
    replace_table(staging.stg_customers(wh["dim_customers"], stamp), os.path.join(target, "stg_customers"))
    replace_table(staging.stg_products(wh["dim_products"], stamp), os.path.join(target, "stg_products"))
    replace_table(staging.stg_orders(wh["fact_orders"], stamp), os.path.join(target, "stg_orders"))
    stg = read_tables(spark, target, ("stg_customers", "stg_products", "stg_orders"))
    orders = stored_copy(marts.order_totals(stg["stg_orders"]))
    replace_table(
        marts.customer_metrics(orders, stg["stg_customers"], stamp),
        os.path.join(target, "fct_customer_metrics"),
    )
    replace_table(
        marts.fct_product_performance(stg["stg_orders"], stg["stg_products"], stamp),
        os.path.join(target, "fct_product_performance"),
    )
    replace_table(marts.monthly_revenue(marts.with_purchase_month(orders), stamp), os.path.join(target, "fct_monthly_revenue"))
    return table_counts(spark, target, MODELS, "model_name")


def declared_tests() -> list[DataTest]:
    """The 33 data tests declared on the dimensions, staging models and marts."""
    tests: list[DataTest] = []

    def key(table: str, column: str) -> None:
        tests.append(DataTest(table, column, "unique"))
        tests.append(DataTest(table, column, "not_null"))

    key("dim_customers", "customer_key")
    key("dim_products", "product_key")
    key("stg_customers", "customer_key")
    key("stg_customers", "customer_id")
    tests.append(DataTest("stg_customers", "customer_state", "not_null"))
    tests.append(DataTest("stg_customers", "is_sao_paulo", "not_null"))
    tests.append(DataTest("stg_customers", "customer_state", "accepted_values", values=tuple(STATE_CODES)))
    tests.append(DataTest("stg_customers", "is_sao_paulo", "accepted_values", values=("true", "false")))
    key("stg_orders", "order_key")
    for c in ("customer_key", "price", "total_amount"):
        tests.append(DataTest("stg_orders", c, "not_null"))
    tests.append(
        DataTest("stg_orders", "customer_key", "relationships", parent="stg_customers", parent_column="customer_key")
    )
    tests.append(DataTest("stg_orders", "delivery_status", "accepted_values", severity="warn", values=DELIVERY_STATUSES))
    key("stg_products", "product_key")
    key("fct_customer_metrics", "customer_key")
    tests.append(DataTest("fct_customer_metrics", "total_orders", "not_null"))
    tests.append(DataTest("fct_customer_metrics", "total_revenue", "not_null"))
    tests.append(DataTest("fct_customer_metrics", "total_revenue", "expression", expression="total_revenue >= 0"))
    tests.append(DataTest("fct_customer_metrics", "customer_segment", "accepted_values", values=SEGMENTS))
    key("fct_product_performance", "product_key")
    tests.append(DataTest("fct_product_performance", "performance_category", "accepted_values", values=TIERS))
    key("fct_monthly_revenue", "month_date")
    tests.append(DataTest("fct_monthly_revenue", "total_revenue", "not_null"))
    return tests


def quality_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Run the declared tests over ``tables`` (dimensions, staging models and marts by name)."""
    return run_tests(declared_tests(), tables)


def publish(spark: SparkSession, warehouse_dir: str, models_dir: str) -> None:
    """Let the names of the warehouse and model tables stand for their newest contents in SQL."""
    for root, names in ((warehouse_dir, WAREHOUSE_TABLES), (models_dir, MODELS)):
        for name in names:
            publish_table(spark, name, os.path.join(root, name))


def data_dictionary(spark: SparkSession, names=WAREHOUSE_TABLES + MODELS) -> DataFrame:
    """One row for each column of the published tables: its place and type, and the table's rows and the column's nulls."""
    parts = []
    for name in names:
        df = spark.table(name)
        counts = df.agg(F.count("*").alias("rows"), *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
        columns = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("rows").alias("row_count"),
                (F.col("rows") - F.col(f"n{i}")).alias("null_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(counts.select(F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, parts)


def build_from(lin: Lineage, target: str, as_of: dt.datetime | None = None) -> None:
    """Cleaned CSV folders, then the warehouse loaded from them, then the models, under ``target``."""
    cleaned, wh_dir = os.path.join(target, "cleaned"), os.path.join(target, "warehouse")
    export_cleaned_csv(lin, cleaned)
    with temporary_copies(lin.spark):
        build_warehouse(load_cleaned_csv(lin, cleaned), wh_dir)
        build_models(lin.spark, wh_dir, os.path.join(target, "models"), as_of).collect()


def refresh_from_csv_exports(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """The whole build from CSV exports; returns the monthly revenue table it wrote.

    ``exports`` holds ``raw_customers.csv``, ``raw_products.csv``, ``raw_orders.csv`` and ``raw_order_items.csv``, each a
    file or a folder of files in order, with header rows.
    """
    build_from(Lineage(spark, exports, read=read_csv_exports), target)
    return read_table(spark, os.path.join(target, "models", "fct_monthly_revenue"))


def nightly_refresh(spark: SparkSession, raw_dir: str, target: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Raw exports to cleaned CSV folders, warehouse, models and data tests under ``target``; returns the test results.

    The results are written to ``quality``, and one row about the run to ``run_status``: ``failed`` is true if at least one
    error-severity test fails, and ``failed_tests`` names those. A violated constraint stops the run before the
    warehouse is written.
    """
    build_from(Lineage(spark, raw_dir), target, as_of)
    wh_dir, models_dir = os.path.join(target, "warehouse"), os.path.join(target, "models")
    tables = {**read_tables(spark, wh_dir, ("dim_customers", "dim_products")), **read_tables(spark, models_dir, MODELS)}
    results_path = os.path.join(target, "quality")
    replace_table(quality_suite(tables), results_path)
    results = read_table(spark, results_path)
    name = F.when((F.col("severity") == "error") & (F.col("status") == "fail"), F.concat_ws(".", "table_name", "column_name", "test_name"))
    status = results.agg(F.array_sort(F.collect_list(name)).alias("failed_tests")).select((F.size("failed_tests") > 0).alias("failed"), "failed_tests")
    replace_table(status, os.path.join(target, "run_status"))
    return results


def row_reconciliation(lin: Lineage) -> DataFrame:
    """Rows per entity at each stage: raw export, cleaned, loaded into the warehouse, staged."""
    # Lines and orders of the fact are counted together, in one row for each order.
    orders = stored_copy(
        lin.unstored_fact.groupBy("order_id").agg(F.count("*").alias("loaded"), F.count_if(staging.is_staged()).alias("staged")).drop("order_id")
    )
    stages = [
        ("customers", lin.raw("customers"), lin.cleaned_customers.df, lin.dim_customers, lin.stg_customers),
        ("products", lin.raw("products"), lin.cleaned_products.df, lin.dim_products, lin.stg_products),
        ("order_items", lin.raw("order_items"), lin.cleaned_items.df, F.sum("loaded"), F.sum("staged")),
        ("orders", lin.raw("orders"), lin.cleaned_orders.df, F.count_if(F.col("loaded") > 0), F.count_if(F.col("staged") > 0)),
    ]
    out = None
    for entity, *frames in stages:
        counts = [orders.agg(F.coalesce(x, F.lit(0)).alias("n")) if isinstance(x, Column) else x.agg(F.count("*").alias("n")) for x in frames]
        rows = None
        for label, c in zip(("raw_rows", "cleaned_rows", "loaded_rows", "staged_rows"), counts):
            part = c.select(F.lit(entity).alias("entity"), F.lit(label).alias("stage"), F.col("n").cast("long"))
            rows = part if rows is None else rows.unionByName(part)
        wide = rows.groupBy("entity").pivot("stage", ["raw_rows", "cleaned_rows", "loaded_rows", "staged_rows"]).agg(
            F.max("n")
        )
        out = wide if out is None else out.unionByName(wide)
    return out
