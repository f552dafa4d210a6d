"""A key for every row of a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, and the name of a column that tells their rows apart and rises with ``doc_id``.

    That is ``doc_id`` itself where no id is null or repeated. Otherwise rows get numbers in a new column, those
    without an id last, and are checkpointed so that the numbers stay.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs, "doc_id"
    key = "row"
    while key in docs.columns:
        key += "_"
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return ordered.withColumn(key, F.monotonically_increasing_id()).checkpoint(), key


def by_key(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, now the key of each row, and ``text``."""
    return docs.select(F.col(key).alias("doc_id"), "text")
