"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder), works on
all documents that the stage before it kept, and returns the documents it keeps, with
the columns it was given; the last one returns token ids.

Every row is a document, whatever its ``doc_id``: rows may share an id or have none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import byte_bpe, decontaminate, quality, secret_scan, simhash
from keyline.session import materialize, scratch_path

#: Column that tells rows apart within a stage.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row (``ROW``), written so that it stays the same."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _texts(rows: DataFrame, name: str = "doc_id") -> DataFrame:
    """The texts of numbered rows, with the number in place of an id."""
    return rows.select(F.col(ROW).alias(name), "text")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id; those without an id come last."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(_texts(rows)).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order)[ROW].alias(ROW))
    return rows.join(first.select(ROW).hint("shuffle_hash"), ROW).select(docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows = _numbered(docs)
    found = decontaminate.find_leaks(_texts(rows), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = materialize(found.select(F.col("doc_id").alias(ROW)).distinct(), "leaks")
    return rows.join(leaks.hint("shuffle_hash"), ROW, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    rows = _numbered(docs)
    found = secret_scan.scan_versions(_texts(rows, "path"), scratch_path(spark, "secret-ledger")).where(F.size("spans") > 0)
    spans = materialize(found.select(F.col("path").alias(ROW), "spans"), "secrets").hint("shuffle_hash")
    text = F.when(F.col("spans").isNotNull(), secret_scan.mask_spans(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    masked = rows.join(spans, ROW, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("spans").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document: ``doc_id, n_tokens, ids``."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret scans", without_secrets),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
