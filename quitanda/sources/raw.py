"""Readers for the four raw marketplace exports.

Each reader applies the export's declared schema and adds ``_pos``, the row's place in export
order: the file's rank among the table's files (by path) shifted left 40 bits, plus the row's
index inside its Parquet file. "Keep the first row" rules and dense surrogate keys order by it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quitanda.functions.text import MISSING_TOKENS

POS = "_pos"
_ROW_BITS = 40
_DELIVERY_BITS = 55

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.IntegerType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [T.StructField("product_id", T.StringType()), T.StructField("product_category_name", T.StringType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "product_name_lenght",
            "product_description_lenght",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        )
    ]
)

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in ORDER_TIMESTAMPS]
)

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
    ]
)

RAW_TABLES = {
    "customers": ("raw_customers", CUSTOMERS_SCHEMA),
    "products": ("raw_products", PRODUCTS_SCHEMA),
    "orders": ("raw_orders", ORDERS_SCHEMA),
    "order_items": ("raw_order_items", ORDER_ITEMS_SCHEMA),
}


def raw_path(raw_dir: str, table: str) -> str:
    """Path of a raw export (``customers``, ``products``, ``orders`` or ``order_items``)."""
    return os.path.join(raw_dir, f"{RAW_TABLES[table][0]}.parquet")


def read_raw(spark: SparkSession, raw_dir: str, table: str, with_position: bool = True) -> DataFrame:
    """Read one raw export with its declared schema, optionally with the ``_pos`` column."""
    _, schema = RAW_TABLES[table]
    df = spark.read.schema(schema).parquet(raw_path(raw_dir, table))
    cols = [F.col(f.name) for f in schema.fields]
    if not with_position:
        return df.select(*cols)
    return with_file_position(spark, df, cols)


def with_file_position(spark: SparkSession, df: DataFrame, cols) -> DataFrame:
    """Select ``cols`` of a Parquet-backed frame and add its export-order ``_pos``."""
    meta = df.select(*cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # The driver's file listing tells whether there is more than one file; only then are the
    # paths (one row per file, in the form the scan reports them) ranked.
    files = [] if len(df.inputFiles()) <= 1 else sorted(r[0] for r in meta.select("_file").distinct().collect())
    if len(files) <= 1:
        file_no = F.lit(0).cast("long")
        joined = meta
    else:
        ranks = spark.createDataFrame([(p, i) for i, p in enumerate(files)], "_file string, _file_no long")
        joined = meta.join(F.broadcast(ranks), "_file")
        file_no = F.col("_file_no")
    pos = F.shiftleft(file_no, _ROW_BITS) + F.col("_row")
    return joined.select(*[F.col(c) for c in df.select(*cols).columns], pos.alias(POS))


# A row's place in its task, below 2**33 by construction of ``monotonically_increasing_id``.
_TASK_BITS = 33

# CSV with a header row, doubled quotes and text kept as written, edge spaces and line breaks included.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "FAILFAST",
}
# Stands for quoted empty text while a file is read; an empty field without quotes is null.
_EMPTY = "\x01"


def read_csv_rows(spark: SparkSession, path: str, names: list[str], multi_line: bool = True) -> DataFrame:
    """The columns ``names`` of all CSV files under ``path`` as text, matched by header name, with ``_pos``.

    CSV has no row index. A task reads a file, or a part of one, in order, so rows are ordered by (file path, start of
    the part, place inside the task). The parts are ranked in a small table, and ``_pos`` packs that rank above the
    row's place. With ``multi_line`` a quoted value may hold line breaks, and each file is read by one task; files
    without such values can be split when it is off.
    """
    df = spark.read.options(**CSV_OPTIONS, emptyValue=_EMPTY, multiLine=str(multi_line).lower()).csv(path)
    with_meta = df.select(
        *[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in names],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _TASK_BITS)).alias("_in_task"),
    )
    ranked = with_meta.select("_file", "_split").distinct()
    ranked = ranked.withColumn("_split_no", F.row_number().over(Window.orderBy("_file", "_split")).cast("long"))
    # One row per part of a file: small enough to send to every task.
    joined = with_meta.join(F.broadcast(ranked), ["_file", "_split"])
    return joined.select(*names, (F.shiftleft(F.col("_split_no"), _TASK_BITS) + F.col("_in_task")).alias(POS))


def read_raw_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read a raw export stored as CSV files under ``path`` with its declared schema and ``_pos``.

    A number field that holds a missing-value token is null; any other text that is not a number fails the job.
    """
    _, schema = RAW_TABLES[table]
    df = read_csv_rows(spark, path, schema.names, multi_line)
    columns = []
    for f in schema.fields:
        text = F.col(f.name)
        if not isinstance(f.dataType, T.StringType):
            number = F.when(~text.isin(*MISSING_TOKENS), text).cast("double")  # whole numbers may be written as 12.0
            text = number.cast(f.dataType)
        columns.append(text.alias(f.name))
    return df.select(*columns, POS)


def read_csv_exports(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw export from the CSV file, or folder of CSV files, named after it in ``folder``."""
    return read_raw_csv(spark, os.path.join(folder, f"{RAW_TABLES[table][0]}.csv"), table)


def read_deliveries(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    """One raw export that came in several deliveries, each a folder of Parquet exports; rows of earlier ones come first."""
    parts = [read_raw(spark, d, table).withColumn(POS, F.col(POS) + F.lit(i << _DELIVERY_BITS)) for i, d in enumerate(folders)]
    return reduce(DataFrame.unionByName, parts)
