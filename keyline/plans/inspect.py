"""Inspecting a landing zone before (or instead of) loading it.

Each job takes the landing folder and returns a lazy DataFrame: table
specs, binding checks, the two scans, width probes and reader comparisons,
and the landing anomalies (redelivered lines, unlisted files, re-sent files,
binding variants).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import binding, scan
from keyline.plans.context import landing
from keyline.spec import target_specs as specs_of


def target_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's declared columns, types, keys and bindable columns."""
    return specs_of(landing(spark, folder).catalog)


def binding_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's binding verdict: ``file_name, target, mode, ok, reason``."""
    land = landing(spark, folder)
    return binding.binding_check(land.manifest(), specs_of(land.catalog))


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every file read with the default reader."""
    land = landing(spark, folder)
    return scan.scan_delimited(land.lines, land.manifest())


def scan_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every file read with the collapsing reader."""
    land = landing(spark, folder)
    return scan.scan_collapsed(land.lines, land.manifest())


def probe_field_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed file's width, from its first non-blank line."""
    land = landing(spark, folder)
    return scan.probe_field_count(land.lines, land.manifest())


def width_mismatch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose probed width differs from their bound column count."""
    land = landing(spark, folder)
    return scan.width_mismatch_files(land.lines, land.manifest())


def reader_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the two readers would split differently."""
    land = landing(spark, folder)
    return scan.reader_disagreements(land.lines, land.manifest())


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no) stored more than once, with the number of copies."""
    lines = landing(spark, folder).lines
    return (
        lines.groupBy("file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unlisted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files present in the lines but absent from the manifest.

    Lines are first reduced to one row per file (partial aggregation, so a
    huge file costs one row per task), then anti-joined with the manifest
    at file level.
    """
    land = landing(spark, folder)
    per_file = land.lines.groupBy("file_name").agg(
        F.count_distinct("line_no").alias("n_lines"), F.max("line_no").alias("max_line")
    )
    listed = land.manifest().select("file_name")
    return per_file.join(listed, "file_name", "left_anti")


def binding_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (target, mode, bound column list) with file counts and landing span."""
    files = landing(spark, folder).manifest()
    return files.groupBy("target", "mode", "columns").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def _salted(col: str, salt: str):
    h = F.xxhash64(F.lit(salt), F.col("line_no"), F.col("line"))
    return F.sum(h.cast("decimal(20,0)")).alias(col)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of distinct files whose stored content is identical.

    Content is the set of a file's (line_no, line) pairs, each once.  Each
    file is reduced to a fingerprint (two independently salted 64-bit hash
    sums and its line count) by an aggregation that combines map-side;
    files are grouped by fingerprint at file level; every candidate file is
    then compared line by line with its group's smallest file, so equality
    is exact.  Only files of the manifest take part.
    """
    land = landing(spark, folder)
    files = land.manifest().select("file_name", "landed_at")
    lines = land.lines.join(files.select("file_name"), "file_name").select(
        "file_name", "line_no", "line"
    ).distinct()
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), _salted("h1", "a"), _salted("h2", "b")
    )
    fp = ["n_lines", "h1", "h2"]
    groups = prints.groupBy(*fp).agg(F.min("file_name").alias("rep"), F.count(F.lit(1)).alias("k")).where(
        F.col("k") > 1
    )
    members = prints.join(groups, fp).select("file_name", "rep", "n_lines")
    others = members.where(F.col("file_name") != F.col("rep"))
    mine = lines.join(others.select("file_name", "rep"), "file_name")
    reps = others.select(F.col("rep").alias("file_name")).distinct()
    theirs = lines.join(reps, "file_name").select(
        F.col("file_name").alias("rep"), "line_no", F.col("line").alias("rep_line")
    )
    agree = (
        mine.join(theirs, ["rep", "line_no"])
        .where(F.col("line") == F.col("rep_line"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("same"))
    )
    verified = (
        others.join(agree, "file_name")
        .where(F.col("same") == F.col("n_lines"))
        .select("file_name", "rep", "n_lines")
    )
    classes = verified.unionByName(
        verified.select(F.col("rep").alias("file_name"), "rep", "n_lines").distinct()
    )
    a = classes.join(files, "file_name").select(
        F.col("file_name").alias("file_a"), "rep", "n_lines", F.col("landed_at").alias("landed_a")
    )
    b = classes.join(files, "file_name").select(
        F.col("file_name").alias("file_b"), "rep", F.col("landed_at").alias("landed_b")
    )
    return (
        a.join(b, "rep")
        .where(F.col("file_a") < F.col("file_b"))
        .select(
            "file_a",
            "file_b",
            "n_lines",
            (F.timestamp_diff("MICROSECOND", F.col("landed_a"), F.col("landed_b")) / 1e6).alias("later"),
        )
    )
