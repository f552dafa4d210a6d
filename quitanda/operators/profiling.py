"""Profiling of raw tables: column profiles, repeats, value frequencies and orphans.

Every profile is one or two aggregations over the table; results are DataFrames, one row per
column, table or relationship.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.functions.numeric import percent
from quitanda.operators.missing import missing_expr


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: ordinal, type, rows, missing values, missing share (2 places) and distinct non-missing values."""
    cols = df.columns
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(cols):
        miss = missing_expr(df, c)
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
        aggs.append(F.count_distinct(F.when(~miss, F.col(c))).alias(f"_d{i}"))
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(i + 1).cast("int").alias("ordinal"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("_rows").cast("long").alias("row_count"),
            F.col(f"_m{i}").cast("long").alias("missing_count"),
            percent(F.col(f"_m{i}"), F.col("_rows"), 2, 10).cast("double").alias("missing_pct"),
            F.col(f"_d{i}").cast("long").alias("distinct_count"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def surplus_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row: ``rows`` and the rows beyond the first of each whole-row value (or key value).

    Nulls compare equal, as they do in ``groupBy``.
    """
    keys = keys or df.columns
    groups = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return groups.agg(F.sum("_n").alias("rows"), (F.sum("_n") - F.count("*")).alias("surplus"))


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(name))


def orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: child rows with a non-null ``col`` absent from the parent, and their distinct values."""
    keys = parent.select(F.col(parent_col).alias(col)).distinct()
    missing = child.select(col).where(F.col(col).isNotNull()).join(keys, col, "left_anti")
    return missing.agg(F.count("*").alias("orphan_rows"), F.count_distinct(col).alias("orphan_keys"))


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, columns, and the column names with their types."""
    fields = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    return df.agg(F.count("*").alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(fields).alias("columns"),
    )


def column_range(df: DataFrame, col: str) -> DataFrame:
    """One row: the smallest and largest non-null value of ``col`` (text compares as text)."""
    return df.agg(F.min(col).alias("min_value"), F.max(col).alias("max_value"))


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order."""
    return df.orderBy(*order_by).limit(n)
