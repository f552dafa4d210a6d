"""Named tables, CSV exports, and what the single jobs write beside their results."""

import os

import pytest

from quitanda.plans import jobs, pipeline
from quitanda.plans.context import Lineage


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_dictionary_of_published_tables(spark, sf0001):
    for _ in range(2):
        rows = jobs.warehouse_catalog(spark, sf0001).collect()
    assert {r.table_name for r in rows} == set(pipeline.WAREHOUSE_TABLES + pipeline.MODELS)
    lin = Lineage(spark, sf0001)
    assert _same(spark.table("fact_orders"), lin.fact_orders)
    fact = [(r.column_name, r.ordinal, r.data_type, r.row_count, r.null_count) for r in rows if r.table_name == "fact_orders"]
    n = lin.fact_orders.count()
    assert fact[0] == ("order_key", 1, "bigint", n, 0) and ("quantity", 9, "int", n, n) in fact
    assert {r.row_count for r in rows if r.table_name == "dim_date"} == {1096}
