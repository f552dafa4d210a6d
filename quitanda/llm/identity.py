"""Exact deduplication by naming blocks.

A text's normal form (white space deleted) is cut into blocks of fixed size. Equal blocks get equal
integer names: blocks are grouped by hash, the few that share a hash are sorted, and each distinct block
is numbered in that order. Adjacent names are then paired and the distinct pairs named in the same way,
level by level, until one name is left for each text. Texts with as many blocks and the same last name are
equal; no two different texts can meet.

Text is shuffled once, as distinct blocks; all later steps move numbers. Equal blocks and pairs are merged
before each shuffle, so a text that makes up a third of all rows costs no more than another. A null text
counts as empty, and so does one of white space alone. ``doc_id`` must be unique and not null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4096
#: Names are numbered within this many groups, so that no task has to number all of them.
NAME_GROUPS = 1 << 20
SPACES = " \t\n\x0b\x0c\r"


def without_spaces(text: str) -> F.Column:
    return F.translate(F.coalesce(F.col(text), F.lit("")), SPACES, "")


def _named(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Number distinct rows in sorted order within groups of their hash; the number is unique over all groups."""
    group = F.pmod(F.xxhash64(*by), F.lit(NAME_GROUPS))
    rank = F.row_number().over(Window.partitionBy("name_group").orderBy(*by))
    return distinct.withColumn("name_group", group).select(*by, (F.col("name_group") * F.lit(1 << 32) + rank).alias("name"))


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES, hashed: Callable[..., F.Column] = F.xxhash64) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points of the original text), ``text_sha256`` and the identity ``(n_blocks, name)``."""
    raw = docs.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        F.encode(without_spaces("text"), "UTF-8").alias("normal"),
    )
    raw = raw.select(
        "*",
        F.sha2("normal", 256).alias("sha"),
        F.greatest(F.lit(1), F.ceil(F.octet_length("normal") / block_bytes)).cast("int").alias("n_blocks"),
    )
    cut = F.transform(
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
        lambda i: F.substring(F.col("normal"), i * block_bytes + 1, F.lit(block_bytes)),
    )
    blocks = raw.select("doc_id", "n_chars", "n_blocks", "sha", F.posexplode(cut).alias("at", "block"))
    blocks = blocks.withColumn("hash", hashed("block"))

    # Distinct blocks by hash. More than one for a hash is next to impossible, and settled by sorting them.
    found = blocks.groupBy("hash").agg(F.sort_array(F.collect_set("block")).alias("found"))
    found = found.select("hash", F.size("found").alias("n"), F.when(F.size("found") > 1, F.col("found")).alias("found")).checkpoint()
    clashes = found.select(F.posexplode("found").alias("rank", "block"))
    blocks = blocks.withColumn("rank", F.lit(0)) if clashes.isEmpty() else blocks.join(clashes, "block", "left").fillna(0, ["rank"])
    names = _named(found.select("hash", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("rank")), ["hash", "rank"])
    first = F.col("at") == 0
    level = blocks.select(
        "doc_id", "n_blocks", "at", "hash", "rank", F.when(first, F.col("n_chars")).alias("n_chars"), F.when(first, F.col("sha")).alias("sha")
    )
    level = level.join(names, ["hash", "rank"]).drop("hash", "rank").checkpoint()

    whole = level.where("at = 0").select("doc_id", "n_chars", F.col("sha").alias("text_sha256"), "n_blocks", "name")
    most = level.agg(F.max("n_blocks")).first()[0] or 1
    level = level.where("n_blocks > 1").select("doc_id", "at", "name")
    while most > 1:
        half = F.col("at") % 2
        pairs = level.groupBy("doc_id", F.expr("at div 2").alias("at")).agg(
            F.max(F.when(half == 0, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(0)).alias("right")
        )
        level = pairs.join(_named(pairs.select("left", "right").distinct(), ["left", "right"]), ["left", "right"])
        level = level.select("doc_id", "at", "name").checkpoint()
        most = (most + 1) // 2
    top = level.select("doc_id", F.col("name").alias("top"))
    return whole.join(top, "doc_id", "left").withColumn("name", F.coalesce("top", "name")).drop("top")


def keep_longest_copy(docs: DataFrame) -> DataFrame:
    """For every document: the one of its equal texts that stays (most code points, then smallest id) and their number."""
    found = text_identities(docs)
    groups = found.groupBy("n_blocks", "name").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("first"))).alias("best"), F.count("*").alias("group_size")
    )
    keep = -F.col("best.first")
    return found.join(groups, ["n_blocks", "name"]).select(
        "doc_id", keep.alias("keep_id"), "group_size", (F.col("doc_id") == keep).alias("kept"), "text_sha256"
    )


def documents_by_exact_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return keep_longest_copy(spark.read.parquet(f"{folder}/documents.parquet"))
