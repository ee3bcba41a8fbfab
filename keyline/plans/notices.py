"""Notices for files that landed without one, proposed from how their lines read.

Every known column binding is tried with every known separator and three ways of
splitting.  A line is read once: for each separator and way it is cut into fields, and each
field is marked with the types that it converts to.  Lines with the same marks are counted
together, so bindings are compared with a few patterns per file instead of with its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.grammar import LOADABLE_CATALOG_TYPES, convert_token, spark_type
from keyline.functions.text import strip_final_cr
from keyline.operators.scan import kept, split_fields
from keyline.plans.context import checked_files, landing
from keyline.spec import target_specs

DELIMITED, KEEP_EMPTY, COLLAPSED = SCANS = ("delimited", "keep_empty", "collapsed")


def known_bindings(files: DataFrame, specs: DataFrame) -> DataFrame:
    """``target, mode, columns, types`` of every binding in use; ``types`` are those that its fields must convert to."""
    used = files.where("ok").select("target", "mode", "columns").distinct()
    types = F.map_from_arrays("declared", "declared_types")
    declared = specs.select("target", F.col("columns").alias("declared"), F.col("types").alias("declared_types"))
    return used.join(declared, "target").select("target", "mode", "columns", F.transform("columns", lambda c: types[c]).alias("types"))


def _fitting(field: Column) -> Column:
    """The catalog types that a field converts to."""
    return F.array_compact(F.array(*(F.when(convert_token(field, spark_type(t)).isNotNull(), F.lit(t)) for t in LOADABLE_CATALOG_TYPES)))


def read_patterns(lines: DataFrame, seps: DataFrame) -> DataFrame:
    """``file_name, sep, scan, fits, n``: how many lines have fields that fit the same types, for each way of cutting them."""
    ways = seps.select("sep", F.explode(F.array(*map(F.lit, SCANS))).alias("scan"))
    every = ways.agg(F.collect_set(F.struct("sep", "scan")).alias("ways")).first()["ways"]  # separators of notices: a handful
    way = F.explode(F.array(*(F.struct(F.lit(w["sep"]).alias("sep"), F.lit(w["scan"]).alias("scan")) for w in every)).cast("array<struct<sep:string,scan:string>>"))
    cut = lines.select("file_name", strip_final_cr(F.col("line")).alias("text"), way.alias("way")).select("file_name", "text", "way.*")
    sep, collapse = F.col("sep"), F.col("scan") == COLLAPSED
    fields = F.when(F.col("scan") == KEEP_EMPTY, split_fields(F.col("text"), sep, F.lit(False), True)).otherwise(split_fields(F.col("text"), sep, collapse))
    marked = cut.where(kept(F.col("text"), sep, collapse)).select("file_name", "sep", "scan", F.transform(fields, _fitting).alias("fits"))
    return marked.groupBy("file_name", "sep", "scan", "fits").agg(F.count("*").alias("n"))


def propose_notices(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each unlisted file every known binding, separator and way of splitting can load.

    One row per file and candidate with a valid line; ``best`` marks those with the most.
    """
    land = landing(spark, folder)
    files = checked_files(land)
    unlisted = land.lines.join(files.select("file_name"), "file_name", "left_anti").select("file_name", "line_no", "line").distinct()
    patterns = read_patterns(unlisted, files.where("ok").select("sep").distinct())
    patterns = patterns.withColumn("n_read", F.sum("n").over(Window.partitionBy("file_name", "sep", "scan")))
    bindings = known_bindings(files, target_specs(land.catalog))
    fits = F.forall(F.arrays_zip("types", "fits"), lambda x: F.array_contains(x["fits"], x["types"]))
    tried = patterns.join(bindings, F.size("fits") == F.size("columns")).where(fits)
    candidate = ["file_name", "target", "mode", "columns", "sep", "scan"]
    counts = tried.groupBy(*candidate).agg(F.max("n_read").alias("n_read"), F.sum("n").alias("n_valid"))
    most = F.max("n_valid").over(Window.partitionBy("file_name"))
    return counts.withColumn("best", F.col("n_valid") == most)
