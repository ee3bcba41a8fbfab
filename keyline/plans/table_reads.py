"""Reads of the stored particle table, as a keyed store would serve them.

Partition-key and clustering-key reads are filters that reach the Parquet
scan as pushed predicates; per-partition summaries are aggregates with a
map-side partial step, so a very large partition key costs one row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.plans.context import PARTICLE
from keyline.spec import load_spec

#: The simulation time read by the snapshot job.
SNAPSHOT_TIME = 0.5
#: The tracer particle and time window read by the range job.
RANGE_PARTICLE = 17587891077137
RANGE_FROM = 0.25
RANGE_TO = 0.5
#: Quantiles of rows per partition key reported for sizing.
QUANTILES = (0.5, 0.9, 0.99, 1.0)


def particle_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored particle table, columns in declared order."""
    spec = load_spec(spark.read.parquet(f"{folder}/target_columns.parquet"), PARTICLE)
    return spark.read.parquet(f"{folder}/particle_table.parquet").select(*spec.columns)


def latest_per_partition(table: DataFrame, partition_key: str, clustering_key: str) -> DataFrame:
    """Row with the greatest clustering value per partition key (NaN greatest).

    ``max_by`` over a struct of the row runs as a sort aggregate with a
    partial step: each task keeps one row per key before the shuffle, so a
    hot partition key is reduced map-side.
    """
    cols = table.columns
    row = F.struct(*[F.col(c) for c in cols])
    return (
        table.groupBy(partition_key)
        .agg(F.max_by(row, F.col(clustering_key)).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def latest_particle_state(spark: SparkSession, folder: str) -> DataFrame:
    """Newest stored row of every particle."""
    return latest_per_partition(particle_table(spark, folder), "part_id", "time")


def partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and time range per particle (NaN times ignored in the range)."""
    t = particle_table(spark, folder)
    finite = F.when(~F.isnan("time"), F.col("time"))
    return t.groupBy("part_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(finite).alias("min_time"),
        F.max(finite).alias("max_time"),
    )


def largest_partitions(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` particles by row count, with their share of all rows.

    Counts are aggregated first (one row per particle), so the global
    ranking window sees only the per-particle counts, cut to the top rows
    by a group limit in every task before the single-partition ranking.
    The table's row count is a scalar taken from Parquet metadata.
    """
    t = particle_table(spark, folder)
    sizes = t.groupBy("part_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = t.count()
    w = Window.orderBy(F.col("n_rows").desc(), F.col("part_id").asc())
    ranked = sizes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        F.col("rank").cast("int"),
        "part_id",
        "n_rows",
        (F.col("n_rows") / F.lit(total)).alias("share"),
    )


def time_slice_snapshot(spark: SparkSession, folder: str, t: float = SNAPSHOT_TIME) -> DataFrame:
    """Every particle's stored row at simulation time ``t`` (pushed-down equality)."""
    return particle_table(spark, folder).where(F.col("time") == F.lit(t))


def partition_range_read(
    spark: SparkSession,
    folder: str,
    part_id: int = RANGE_PARTICLE,
    start: float = RANGE_FROM,
    end: float = RANGE_TO,
) -> DataFrame:
    """One particle's rows with ``start <= time < end``, in time order."""
    t = particle_table(spark, folder)
    return t.where(
        (F.col("part_id") == F.lit(part_id))
        & (F.col("time") >= F.lit(start))
        & (F.col("time") < F.lit(end))
    ).orderBy("time")


def approx_partition_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of rows per particle; the 1.0 quantile is the exact maximum."""
    sizes = particle_table(spark, folder).groupBy("part_id").agg(F.count(F.lit(1)).alias("n_rows"))
    qs = [q for q in QUANTILES if q < 1.0]
    stats = sizes.agg(
        F.percentile_approx("n_rows", list(qs), 10000).alias("v"),
        F.max("n_rows").alias("top"),
    )
    pairs = [F.struct(F.lit(q).alias("q"), F.col("v")[i].alias("n_rows")) for i, q in enumerate(qs)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("top").alias("n_rows")))
    return stats.select(F.explode(F.array(*pairs)).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.n_rows").cast("long").alias("n_rows")
    )
