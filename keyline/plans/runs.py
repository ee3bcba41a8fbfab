"""Operational reports over the run log: attempts, commit latency, pending files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.sources.landing import manifest


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files = manifest(spark.read.parquet(f"{folder}/dump_files.parquet"))
    log = spark.read.parquet(f"{folder}/load_log.parquet")
    return files, log


def run_history(log: DataFrame) -> DataFrame:
    """Per file: attempts, failed, stopped and committed runs, commit and start times."""
    return log.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed"),
        F.count_if(F.col("status") == "running").cast("long").alias("stopped"),
        F.count_if(F.col("status") == "committed").cast("long").alias("committed"),
        F.max(F.when(F.col("status") == "committed", F.col("finished_at"))).alias("committed_at"),
        F.max("started_at").alias("last_started"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
        F.min(F.when(F.col("status") == "committed", F.col("finished_at"))).alias("first_commit"),
    )


def run_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in the manifest or the run log with its run history."""
    files, log = _tables(spark, folder)
    hist = run_history(log)
    listed = files.select("file_name", F.lit(True).alias("listed"))
    return listed.join(hist, "file_name", "full_outer").select(
        "file_name",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("attempts", "failed", "stopped", "committed")],
        "committed_at",
        "last_started",
    )


def landing_to_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from a listed file's landing to its first committed run."""
    files, log = _tables(spark, folder)
    hist = run_history(log).where(F.col("first_commit").isNotNull())
    return files.join(hist, "file_name").select(
        "file_name",
        "landed_at",
        "first_commit",
        (F.timestamp_diff("MICROSECOND", F.col("landed_at"), F.col("first_commit")) / 1e6).alias("seconds"),
    )


def pending(files: DataFrame, log: DataFrame) -> DataFrame:
    """Listed files with no committed run, with their attempts and last status."""
    hist = run_history(log)
    return (
        files.join(hist, "file_name", "left")
        .where(F.coalesce(F.col("committed"), F.lit(0)) == 0)
        .select(
            "file_name",
            "target",
            "mode",
            "landed_at",
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            "last_status",
        )
    )


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that still need loading because none of their runs committed."""
    files, log = _tables(spark, folder)
    return pending(files, log)
