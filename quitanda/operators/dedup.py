"""Deduplication in export order.

Both operators are aggregations, so Spark combines rows map-side before the shuffle: a key or a
row value repeated across a third of the table reaches the reducer as one row per map task, not
as one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.sources.raw import POS


def keep_first(df: DataFrame, keys: list[str], pos: str = POS) -> DataFrame:
    """One row per ``keys`` value: the row with the smallest ``pos``. Column order is kept."""
    others = [c for c in df.columns if c not in keys and c != pos]
    first = df.groupBy(*keys).agg(F.min(F.struct(F.col(pos), *[F.col(c) for c in others])).alias("_first"))
    return first.select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in [pos] + others]).select(
        *df.columns
    )


def distinct_rows(df: DataFrame, pos: str = POS) -> DataFrame:
    """Rows equal in every column except ``pos`` (nulls equal) reduced to one, keeping the first ``pos``."""
    data = [c for c in df.columns if c != pos]
    return df.groupBy(*data).agg(F.min(pos).alias(pos)).select(*df.columns)
