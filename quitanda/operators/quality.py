"""Declarative data tests: unique, not null, accepted values, relationships and expressions.

A test passes when it finds no failure. Each test is a one-row aggregate; a suite is the union of
its tests, run as one Spark job. Failures count:

* unique: distinct non-null values occurring twice or more;
* not_null: null rows;
* accepted_values: distinct non-null values outside the list;
* relationships: non-null child rows without a parent;
* expression: rows where the expression is false (null passes).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DataTest:
    table: str
    column: str
    kind: str
    severity: str = "error"
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    expression: str | None = None


def failures(test: DataTest, tables: dict[str, DataFrame]) -> DataFrame:
    """One row with column ``failures`` for ``test`` over ``tables`` (by name)."""
    df = tables[test.table]
    c = F.col(test.column)
    if test.kind == "unique":
        repeated = df.where(c.isNotNull()).groupBy(c).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
        return repeated.agg(F.count("*").alias("failures"))
    if test.kind == "not_null":
        return df.agg(F.count_if(c.isNull()).alias("failures"))
    if test.kind == "accepted_values":
        allowed = [str(v) for v in test.values]
        text = c.cast("string")
        outside = F.when(c.isNotNull() & ~text.isin(*allowed), text)
        return df.agg(F.count_distinct(outside).alias("failures"))
    if test.kind == "relationships":
        parent = tables[test.parent].select(F.col(test.parent_column).alias("_k")).distinct()
        orphans = df.where(c.isNotNull()).join(parent, c == F.col("_k"), "left_anti")
        return orphans.agg(F.count("*").alias("failures"))
    if test.kind == "expression":
        return df.agg(F.count_if(~F.coalesce(F.expr(test.expression), F.lit(True))).alias("failures"))
    raise ValueError(f"unknown test kind {test.kind}")


_ROW_KINDS = ("not_null", "expression")


def _row_condition(test: DataTest) -> Column:
    if test.kind == "not_null":
        return F.col(test.column).isNull()
    return ~F.coalesce(F.expr(test.expression), F.lit(True))


def run_tests(tests: Sequence[DataTest], tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, test_name, severity, failures, status)`` per test, in test order.

    Row-level tests (not null, expressions) of one table share a single aggregation over it;
    each uniqueness, accepted-values and relationship test is its own aggregation.
    """
    results = []
    by_table: dict[str, list[int]] = {}
    for i, t in enumerate(tests):
        if t.kind in _ROW_KINDS:
            by_table.setdefault(t.table, []).append(i)
        else:
            results.append(failures(t, tables).select(F.lit(i).alias("_i"), F.col("failures").cast("long")))
    for table, idx in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(_row_condition(tests[i])).alias(f"f{i}") for i in idx]
        )
        entries = [F.struct(F.lit(i).alias("_i"), F.col(f"f{i}").cast("long").alias("failures")) for i in idx]
        results.append(counts.select(F.inline(F.array(*entries))))
    stacked = results[0]
    for r in results[1:]:
        stacked = stacked.unionByName(r)
    meta = [
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(t.table).alias("table_name"),
            F.lit(t.column).alias("column_name"),
            F.lit(t.kind).alias("test_name"),
            F.lit(t.severity).alias("severity"),
        )
        for i, t in enumerate(tests)
    ]
    # One row per declared test: a tiny table joined on the test number.
    labels = stacked.sparkSession.range(1).select(F.inline(F.array(*meta)))
    out = labels.join(stacked, "_i")
    n = F.col("failures")
    status = F.when(n == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    return out.orderBy("_i").select("table_name", "column_name", "test_name", "severity", "failures", status.alias("status"))
