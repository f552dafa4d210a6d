"""Incremental loads end equal to full rebuilds; repeating a batch changes nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F
from quitanda.plans import incremental, jobs, warehouse
from quitanda.plans.context import Lineage

CUT = dt.datetime(2018, 7, 1)


def test_fact_append_matches_full_load_and_skips_repeats(spark, sf001, tmp_dir):
    lin = Lineage(spark, sf001)
    lines = incremental.fact_lines(lin.resolved_lines)
    first, second = incremental.purchase_before(lines, CUT)
    table = os.path.join(tmp_dir, "fact")
    k = incremental.append_fact_batch(spark, table, first)
    added = incremental.append_fact_batch(spark, table, second)
    assert incremental.append_fact_batch(spark, table, second) == 0
    assert incremental.append_fact_batch(spark, table, first) == 0
    got = incremental.read_batched_table(spark, table)
    full = lin.fact_orders
    cols = [c for c in warehouse.FACT_COLUMNS if c != "order_key"]
    assert got.count() == full.count() == k + added
    assert got.select(cols).exceptAll(full.select(cols)).count() == 0
    keys = sorted(r.order_key for r in got.select("order_key").collect())
    assert keys == list(range(1, k + added + 1))
    early = got.where(F.col("order_purchase_timestamp") < F.lit(CUT).cast("timestamp_ntz"))
    assert early.agg(F.max("order_key")).first()[0] == k


def test_interrupted_append_leaves_no_gap(spark, sf001, tmp_dir):
    lin = Lineage(spark, sf001)
    first, second = incremental.purchase_before(incremental.fact_lines(lin.resolved_lines), CUT)
    table = os.path.join(tmp_dir, "fact")
    k = incremental.append_fact_batch(spark, table, first)
    # An append stopped before its commit leaves only a staging folder beside the table.
    second.limit(10).write.parquet(table + ".__staging_interrupted")
    added = incremental.append_fact_batch(spark, table, second)
    keys = sorted(r.order_key for r in incremental.read_batched_table(spark, table).select("order_key").collect())
    assert keys == list(range(1, k + added + 1))
