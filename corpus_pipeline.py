"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run`` writes each result as Parquet to the
shared folder that the session names in ``spark.checkpoint.dir`` and reads it again for the next stage, so a
stopped run loses no more than the stage it was in. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.lines import without_similar_lines
from quitanda.llm.near_copies import first_of_near_copies
from quitanda.llm.packing import pack_documents
from quitanda.llm.passages import remove_repeated_passages
from quitanda.llm.quality import without_poor_documents
from quitanda.llm.rows import by_key, with_row_key
from quitanda.llm.tokens import tokenizer_path
from quitanda.sources.tables import checkpoint_dir


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return without_poor_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier line."""
    return _with_length(without_similar_lines(docs))


def near_copy_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each component of near copies."""
    return first_of_near_copies(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that repeat an earlier one; documents of which nothing is left go."""
    rows, key = with_row_key(docs)
    left = remove_repeated_passages(by_key(rows, key)).where("n_removed < n_words").select(F.col("doc_id").alias(key), "text")
    return _with_length(rows.drop("text").join(left, key).select(*docs.columns))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-copy dedup", near_copy_dedup),
    ("passage dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    to = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{k}")
        docs = spark.read.parquet(f"{to}/{k}")
    return docs
