"""Sinks, constraint checks, data tests and reruns of the nightly build."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quitanda.operators.quality import DataTest, run_tests
from quitanda.plans import pipeline
from quitanda.plans.context import Lineage


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_constraints_stop_the_load(spark, sf0001, tmp_dir):
    lin = Lineage(spark, sf0001)
    tables, money = pipeline.build_star_schema(lin)
    broken = dict(tables)
    long_city = F.when(F.col("customer_key") == 1, F.lit("x" * 101)).otherwise(F.col("customer_city"))
    broken["dim_customers"] = tables["dim_customers"].withColumn("customer_city", long_city).unionByName(
        tables["dim_customers"].limit(1)
    )
    report = {(r.table_name, r.constraint_name): r.violations for r in pipeline.constraint_report(broken, money).collect()}
    assert report[("dim_customers", "length_customer_city")] >= 1
    assert report[("dim_customers", "pk_unique")] == 2
    assert report[("fact_orders", "fk_customer")] == 0
    over = money.union(spark.createDataFrame([(1e9, 1.0)], money.schema))
    report = {(r.table_name, r.constraint_name): r.violations for r in pipeline.constraint_report(tables, over).collect()}
    assert report[("fact_orders", "range_price")] == 1


def test_each_kind_of_data_test_fails_on_broken_rows(spark):
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    child = spark.createDataFrame([(1, "A", 5.0), (1, "B", -1.0), (3, None, None), (None, "A", 1.0)], "k int, label string, v double")
    tests = [
        DataTest("child", "k", "unique"),
        DataTest("child", "k", "not_null"),
        DataTest("child", "label", "accepted_values", values=("A",)),
        DataTest("child", "k", "relationships", parent="parent", parent_column="k"),
        DataTest("child", "v", "expression", expression="v >= 0"),
        DataTest("child", "label", "accepted_values", severity="warn", values=("A",)),
    ]
    got = [(r.test_name, r.failures, r.status) for r in run_tests(tests, {"child": child, "parent": parent}).collect()]
    assert got == [
        ("unique", 1, "fail"),
        ("not_null", 1, "fail"),
        ("accepted_values", 1, "fail"),
        ("relationships", 1, "fail"),
        ("expression", 1, "fail"),
        ("accepted_values", 1, "warn"),
    ]
    assert len(pipeline.declared_tests()) == 33
