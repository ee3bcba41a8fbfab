"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import byte_bpe, decontaminate, licenses, pieces, quality, repeats, secret_scan, simhash, vector_codes, warc
from keyline.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in every document, by digest of whole texts, paragraphs and lines."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back and assemble the captures."""
    path = scratch_path(spark, "warc")
    warc.write_pages(_table(spark, folder, "pages"), path)
    return warc.page_captures(spark, path)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, through a new ledger of scanned texts."""
    docs = _table(spark, folder, "documents").withColumnRenamed("doc_id", "path")
    found = secret_scan.span_digests(secret_scan.scan_versions(docs, scratch_path(spark, "secret-ledger")))
    return found.withColumnRenamed("path", "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, as they are or with a few edits."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by their SimHash."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents as token files and read them back."""
    from keyline.llm import token_files as files

    path = scratch_path(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    written = files.write_token_files(_table(spark, folder, "documents"), path, tokenizer, end_id)
    return files.read_token_files(written, path)


def byte_bpe_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents by byte-level BPE, decode them and sum up both sides."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip(_table(spark, folder, "documents"), ranks)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What removing long repeated strings leaves of every document.

    ``n_bytes`` is the size before; ``text`` is what remains, where a character that was
    cut in the middle shows as U+FFFD.
    """
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def vector_codes_and_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with their errors by vector and by label."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def piece_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode all documents into SentencePiece ids, decode them and sum up both sides."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.round_trip(_table(spark, folder, "documents"), model)
