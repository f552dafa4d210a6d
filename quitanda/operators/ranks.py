"""Ranks over a whole table without a window in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quitanda.sources.tables import cut_lineage


def with_count_below(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: how many rows have a smaller value in ``column``, which holds no nulls.

    Rows are counted per value and the values dealt to ranges, so a value that many rows share is one row here. Each
    range adds up its own counts; one row per range carries the sum to the next.
    """
    values = df.groupBy(column).agg(F.count("*").alias("_n")).repartitionByRange(column)
    values = cut_lineage(values.withColumn("_range", F.spark_partition_id()))  # stored: the ranges must stay as they are
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("_range").agg(F.sum("_n").alias("_all")).select("_range", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    below = values.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0))).join(ranges, "_range")
    return df.join(below.select(column, (F.col("_before") + F.col("_inside")).alias(name)), column).select(*df.columns, name)
