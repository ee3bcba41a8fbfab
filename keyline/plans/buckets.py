"""The particle table in partitions of bounded size.

A finely sampled particle outgrows what a keyed store handles under one partition key.
Its rows are cut into buckets by time, and a directory says which times each bucket holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.plans.offline import bulk_convert_into_existing
from keyline.session import materialize, scratch_path
from keyline.sources.tables import KeyedTable
from keyline.spec import TableSpec

ROWS_PER_BUCKET = 1000

BY_BUCKET = TableSpec.of(
    "sim.particle_by_bucket",
    "part_id bigint, bucket int, time double, block string, family int, par_type int, subdom int, "
    "xcoord double, xvelo double, ycoord double, yvelo double, zcoord double, zvelo double",
    ["part_id", "bucket"],
    ["time"],
)
DIRECTORY = TableSpec.of(
    "sim.particle_buckets",
    "part_id bigint, bucket int, first_time double, last_time double, n_rows bigint",
    ["part_id"],
    ["bucket"],
)


def with_buckets(rows: DataFrame, key: str, order: str, size: int = ROWS_PER_BUCKET) -> DataFrame:
    """``rows`` with ``bucket``: 0 for the first ``size`` rows of each ``key`` by ``order``, 1 for the next, and so on.

    Rows are dealt out by ranges of key and order, so a key with very many rows spans several
    tasks.  Each task numbers its own rows; only their counts by key are added up across tasks.
    """
    ranged = rows.repartitionByRange(key, order).sortWithinPartitions(key, order)
    placed = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(placed, "ranged")
    parts = placed.groupBy(key, "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(key, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    number = F.col("_at") + F.col("_shift")
    return placed.join(starts, [key, "_part"]).withColumn("bucket", F.floor(number / size).cast("int")).select(*rows.columns, "bucket")


def read_range(spark: SparkSession, root: str, part_id: int, first: float, last: float) -> DataFrame:
    """Rows of one particle from ``first`` to ``last``, from the buckets that hold such times."""
    listed = KeyedTable(spark, root, DIRECTORY).read_or_empty().where(F.col("part_id") == part_id)
    held = listed.where((F.col("first_time") <= last) & (F.col("last_time") >= first)).agg(F.min("bucket"), F.max("bucket")).first()
    rows = KeyedTable(spark, root, BY_BUCKET).read_or_empty().where(F.col("part_id") == part_id)
    return rows.where(F.col("bucket").between(held[0], held[1]) & F.col("time").between(first, last))


def split_wide_partitions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The loaded particle table keyed by particle and bucket, with its directory beside it."""
    root = root or scratch_path(spark, "tables")
    table = KeyedTable(spark, root, BY_BUCKET)
    table.commit(with_buckets(bulk_convert_into_existing(spark, folder, root), "part_id", "time"), note="by bucket")
    found = table.read()
    times = found.groupBy("part_id", "bucket").agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count("*").alias("n_rows"))
    KeyedTable(spark, root, DIRECTORY).commit(times, note="directory")
    return found
