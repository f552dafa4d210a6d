"""Sharding by longest-processing-time scheduling.

Documents with equal texts form a group and stay together. Groups go, largest first, to the shard with the
least bytes so far, which a heap gives. To do this for any number of groups:

1. groups that hold more than a small share of all bytes or rows, of which there can be only a bounded
   number, are scheduled one by one;
2. all other groups are dealt to ``BUCKETS`` buckets by hash, and each bucket schedules its own groups into
   as many bins as there are shards, in its own task;
3. the bins, at most ``BUCKETS * n_shards``, are scheduled with the large groups.

The law is ``bytes``: shard sizes are nearly equal, and equal up to one group where groups are small. A null
text has no bytes and forms a group with other null texts. ``doc_id`` must be unique and not null.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tasks that schedule small groups. With n shards, the driver sees n bins of each at most.
BUCKETS = 1024
#: A group is large if it holds more than one such part of all bytes or of all rows.
LARGE_PART = 4096
#: Documents of a shard are numbered within so many slices, so that no task has to number a whole shard.
SLICES = 256


def schedule(sizes: list[int], n_shards: int) -> list[int]:
    """Shard of each item: in order of falling size, always the least loaded shard, the lowest number on ties."""
    loads = [(0, k) for k in range(n_shards)]
    shard = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, k = loads[0]
        heapq.heapreplace(loads, (load + sizes[i], k))
        shard[i] = k
    return shard


def _bins(bucket: pd.DataFrame, n_shards: int) -> pd.DataFrame:
    bucket = bucket.sort_values("content", ignore_index=True)
    return bucket.assign(bin=np.array(schedule(bucket["bytes"].tolist(), n_shards), dtype=np.int32))[["content", "bytes", "bucket", "bin"]]


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each shard."""
    spark = docs.sparkSession
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("content"),  # a clash would only keep two groups together
    ).checkpoint()
    groups = rows.groupBy("content").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    total = rows.agg(F.sum("size"), F.count("*")).first()
    is_large = (F.col("bytes") * LARGE_PART > (total[0] or 0)) | (F.col("rows") * LARGE_PART > total[1])

    large = groups.where(is_large).select("content", "bytes").orderBy("content").collect()  # fewer than 2 * LARGE_PART
    small = groups.where(~is_large).withColumn("bucket", F.pmod("content", F.lit(BUCKETS)).cast("int"))
    binned = (
        small.groupBy("bucket")
        .applyInPandas(lambda b: _bins(b, n_shards), "content long, bytes long, bucket int, bin int")
        .checkpoint()
    )
    bins = binned.groupBy("bucket", "bin").agg(F.sum("bytes").alias("bytes")).orderBy("bucket", "bin").collect()

    shards = schedule([r.bytes for r in large] + [r.bytes for r in bins], n_shards)
    of_large = spark.createDataFrame([(r.content, k) for r, k in zip(large, shards)], "content long, shard int")
    of_bins = spark.createDataFrame([(r.bucket, r.bin, k) for r, k in zip(bins, shards[len(large) :])], "bucket int, bin int, shard int")
    of_small = binned.join(F.broadcast(of_bins), ["bucket", "bin"]).select("content", F.col("shard").alias("small_shard"))

    placed = rows.join(F.broadcast(of_large), "content", "left")
    placed = placed.where("shard is not null").unionByName(
        placed.where("shard is null").drop("shard").join(of_small, "content").withColumnRenamed("small_shard", "shard")
    )
    placed = placed.select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice")).checkpoint()
    sizes = placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))  # n_shards * SLICES rows
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("shard", "slice", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id")) - 1
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(starts), ["shard", "slice"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"))
    )


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
