"""Incremental loads: appending fact lines, merging customer records, refreshing monthly revenue.

* Fact appends commit each batch as one folder, written aside and renamed into the table, so an
  interrupted append has either added the whole batch or nothing. Lines already in the table
  (by their identity columns) are skipped, so repeating or resuming a batch adds nothing twice,
  and new keys continue from the table's largest key in export order.
* The customer dimension is merged by ``customer_id`` and replaced as a whole; known customers
  keep their keys, new ones get the next keys in batch order.
* Monthly revenue keeps its staged lines partitioned by purchase month; a batch rewrites only
  the months it touches (dynamic partition overwrite) plus the months whose previous-month
  revenue changes as a result.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions.numeric import growth_pct
from quitanda.operators.keys import dense_keys
from quitanda.plans import marts, warehouse
from quitanda.sources.raw import POS
from quitanda.sources.tables import PARQUET_OPTIONS, _hadoop_fs, current_version, delete_folders, path_exists, read_table, replace_table, stored_copy

# A fact line's identity. The stored lines keep product_id, as product keys change when the product export does.
FACT_IDENTITY = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
_BATCH_DIR = re.compile(r"batch=(\d+)$")


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _batch_dirs(spark: SparkSession, table: str) -> list[int]:
    if not path_exists(spark, table):
        return []
    fs, root, _ = _hadoop_fs(spark, table)
    out = []
    for status in fs.listStatus(root):
        m = _BATCH_DIR.search(status.getPath().getName())
        if m and status.isDirectory():
            out.append(int(m.group(1)))
    return sorted(out)


def read_batched_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of every committed batch folder of ``table`` (None when nothing is committed)."""
    if not _batch_dirs(spark, table):
        return None
    return spark.read.parquet(table).drop("batch")


def append_fact_batch(spark: SparkSession, table: str, lines: DataFrame) -> int:
    """Append fact ``lines`` (with ``_pos``, without keys) that the table lacks; return how many.

    Keys continue from the table's largest ``order_key`` in ``_pos`` order.
    """
    existing = read_batched_table(spark, table)
    if existing is None:
        new, start, batch_no = lines, 1, 1
    else:
        seen = existing.select(*FACT_IDENTITY)
        # Stored, as numbering reads the new lines twice.
        new = stored_copy(lines.join(seen, _null_safe_on(lines, seen, FACT_IDENTITY), "left_anti"))
        start = (existing.agg(F.max("order_key")).first()[0] or 0) + 1
        batch_no = _batch_dirs(spark, table)[-1] + 1
    keyed = dense_keys(new, "order_key", start=start).select(*warehouse.FACT_COLUMNS, "product_id")
    staging = f"{table.rstrip('/')}.__staging_{uuid.uuid4().hex}"
    keyed.write.mode("errorifexists").options(**PARQUET_OPTIONS).parquet(staging)
    added = spark.read.parquet(staging).count()
    fs, _, jvm = _hadoop_fs(spark, staging)
    if added == 0:
        fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
        return 0
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(table))
    target = jvm.org.apache.hadoop.fs.Path(os.path.join(table, f"batch={batch_no:06d}"))
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise RuntimeError(f"could not commit batch {batch_no} to {table}")
    return added


def fact_lines(resolved: DataFrame) -> DataFrame:
    """Resolved lines that the fact keeps, with the fact's columns (less the key) and ``_pos``."""
    return warehouse.fact_rows(resolved)


def purchase_before(df: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Split lines into those purchased before ``cutoff`` and the rest."""
    early = F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    return df.where(early), df.where(~early)


# ---------------------------------------------------------------------------------------------
# Customer dimension merge


def merge_customers(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge cleaned customer rows (with ``_pos``) into the dimension at ``table`` by ``customer_id``.

    Known ids keep their key and take the batch's city, state and zip; new ids get keys after the
    largest key, in batch order. The table is replaced as a whole, so a repeated merge is a no-op.
    """
    attrs = ["customer_city", "customer_state", "customer_zip_code_prefix"]
    if current_version(spark, table) is None:
        dim = warehouse.build_dim_customers(batch).drop(POS)
        replace_table(dim, table)
        return
    current = read_table(spark, table)
    start = (current.agg(F.max("customer_key")).first()[0] or 0) + 1
    incoming = batch.select("customer_id", *attrs, POS)
    updated = current.alias("c").join(incoming.alias("b"), "customer_id", "left").select(
        "customer_key",
        "customer_id",
        *[F.when(F.col(f"b.{POS}").isNotNull(), F.col(f"b.{a}")).otherwise(F.col(f"c.{a}")).alias(a) for a in attrs],
    )
    fresh = incoming.join(current.select("customer_id"), "customer_id", "left_anti")
    added = dense_keys(fresh, "customer_key", start=start).select("customer_key", "customer_id", *attrs)
    merged = updated.unionByName(added).select(
        "customer_key", "customer_id", "customer_city", "customer_state", "customer_zip_code_prefix"
    )
    replace_table(merged, table)


# ---------------------------------------------------------------------------------------------
# Monthly revenue kept current


def _monthly_rows(lines: DataFrame, stamp: Column) -> DataFrame:
    """Mart rows (growth columns null) for the months present in ``lines``."""
    full = marts.fct_monthly_revenue(lines, stamp)
    return full.drop("prev_month_revenue", "revenue_growth_pct")


def refresh_monthly_revenue(
    spark: SparkSession, lines_table: str, mart_table: str, batch: DataFrame, as_of: dt.datetime
) -> None:
    """Add staged ``batch`` lines, with their ``product_id``, and rewrite only the mart months whose values change.

    A stored line that the batch holds too gives way to the batch's copy, whose keys are the current ones.
    """
    stamp = F.lit(as_of).cast("timestamp")
    batch = marts.with_purchase_month(batch)
    months = [(r.year, r.month) for r in batch.select("year", "month").distinct().collect()]
    if not months:
        return
    touched = reduce(lambda a, b: a | b, [(F.col("year") == y) & (F.col("month") == m) for y, m in months])
    if path_exists(spark, lines_table):
        stored = spark.read.parquet(lines_table).where(touched)
        again = batch.select(*FACT_IDENTITY)
        others = stored.join(again, _null_safe_on(stored, again, FACT_IDENTITY), "left_anti")
        month_lines = others.unionByName(batch.select(*stored.columns))
    else:
        month_lines = batch
    # Only the touched month partitions of the line store are replaced. Spark writes them aside and moves them into
    # place when all are whole, so the lines they replace can be read until then.
    writer = month_lines.select(*batch.columns).write.mode("overwrite").options(**PARQUET_OPTIONS)
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(lines_table)

    fresh = _monthly_rows(spark.read.parquet(lines_table).where(touched), stamp)
    old = spark.read.parquet(mart_table) if path_exists(spark, mart_table) else None
    if old is None:
        combined = fresh.withColumn("_touched", F.lit(True))
        old_prev = None
    else:
        keep = old.join(fresh.select("month_date"), "month_date", "left_anti")
        combined = keep.drop("prev_month_revenue", "revenue_growth_pct").withColumn("_touched", F.lit(False)).unionByName(
            fresh.withColumn("_touched", F.lit(True))
        )
        old_prev = old.select("month_date", F.col("prev_month_revenue").alias("_old_prev"))
    # One row per month: ordering all months in one task is cheap.
    prev = F.lag("total_revenue").over(Window.orderBy("month_date"))
    with_prev = combined.withColumn("prev_month_revenue", prev.cast("decimal(20,2)"))
    if old_prev is not None:
        with_prev = with_prev.join(old_prev, "month_date", "left")
    else:
        with_prev = with_prev.withColumn("_old_prev", F.lit(None).cast("decimal(20,2)"))
    changed = F.col("_touched") | ~F.col("prev_month_revenue").eqNullSafe(F.col("_old_prev"))
    rows = with_prev.where(changed).select(
        *[c for c in marts.MONTHLY_COLUMNS if c not in ("prev_month_revenue", "revenue_growth_pct", "updated_at")],
        "prev_month_revenue",
        growth_pct(F.col("total_revenue"), F.col("prev_month_revenue")).alias("revenue_growth_pct"),
        stamp.alias("updated_at"),
    )
    staged_rows = f"{mart_table.rstrip('/')}.__staging_{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").partitionBy("month_date").parquet(staged_rows)
    spark.read.parquet(staged_rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month_date"
    ).parquet(mart_table)
    delete_folders(spark, [staged_rows])


def read_monthly_mart(spark: SparkSession, mart_table: str) -> DataFrame:
    df = spark.read.parquet(mart_table)
    return df.select(*[F.col(c).cast("date") if c == "month_date" else F.col(c) for c in marts.MONTHLY_COLUMNS])
