"""Tables for readers of the particle table: what a load changed, other keys, a common time grid."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.plans.incremental import replay_manifest
from keyline.plans.offline import load_particle_info
from keyline.plans.table_reads import particle_table
from keyline.session import scratch_path
from keyline.sources.tables import KeyedTable
from keyline.spec import TableSpec

#: The simulated span in steps of 1/100 s.
GRID_STEPS, STEPS_PER_SECOND = 200, 100
COORDINATES = ("xcoord", "ycoord", "zcoord")
#: Cells of the concentration field along one metre.
CELLS_PER_METRE = 128

BY_SUBDOMAIN = TableSpec.of(
    "sim.particle_by_subdomain",
    "subdom int, time double, part_id bigint, xcoord double, xvelo double, ycoord double, yvelo double, "
    "zcoord double, zvelo double, diameter float, density float, label string",
    ["subdom"],
    ["time", "part_id"],
)


def changed_rows(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Net changes from ``old`` to ``new``, which have the same columns and one row per key.

    ``change`` is ``insert``, ``delete`` or ``update``, and ``changed`` names an
    update's differing columns.  Other columns hold the new values; a delete has
    nulls.  NaN equals NaN, ``0.0`` equals ``-0.0``, and null equals only null.
    """
    values = [c for c in old.columns if c not in key]
    before = old.select(*[F.col(c).alias(f"_old_{c}") for c in old.columns], F.lit(True).alias("_was"))
    after = new.select(*old.columns, F.lit(True).alias("_is"))
    both = after.join(before, [after[k] == before[f"_old_{k}"] for k in key], "full_outer")
    differs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in values]), lambda c: c.isNotNull()
    )
    change = F.when(F.col("_was").isNull(), "insert").when(F.col("_is").isNull(), "delete").when(F.size(differs) > 0, "update")
    return both.withColumn("change", change).where("change is not null").select(
        *[F.coalesce(k, f"_old_{k}").alias(k) for k in key],
        "change",
        F.when(F.col("change") == "update", differs).alias("changed"),
        *values,
    )


def manifest_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Net row changes that all landed files make to the stored particle table."""
    return changed_rows(particle_table(spark, folder), replay_manifest(spark, folder), ["part_id", "time"])


def particles_by_subdomain(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The particle table keyed by subdomain and time, with each particle's attributes.

    Rows are dealt out by ranges of the whole key, so a large subdomain spans
    several files in key order.  Rows without a subdomain have no key here and go
    to a new folder under ``<root>/rejects``.
    """
    root = root or scratch_path(spark, "tables")
    stored = particle_table(spark, folder)
    stored.where("subdom is null").write.parquet(f"{root}/rejects/load={uuid.uuid4().hex}")
    info = load_particle_info(spark, folder, root).select("part_id", "diameter", "density", "label")
    rows = stored.where("subdom is not null").join(info, "part_id", "left").select(*BY_SUBDOMAIN.columns)
    table = KeyedTable(spark, root, BY_SUBDOMAIN)
    table.commit(rows.repartitionByRange(*BY_SUBDOMAIN.primary_key), note="by subdomain", partitioned=True)
    return table.read()


def resample(rows: DataFrame, steps: int = GRID_STEPS, per_second: int = STEPS_PER_SECOND) -> DataFrame:
    """Coordinates of every particle at the times ``k / per_second`` within its own span, for ``k`` up to ``steps``.

    Between two samples they are interpolated linearly, and ``gap`` is the time
    between the samples; a sample at the grid time itself is taken as it is.

    Only the first and last sample of each grid interval can neighbour a grid time.
    A partial aggregate keeps those, so a particle has a bounded number of rows
    from then on, however finely it was sampled.
    """

    def grid(k):
        return k.cast("double") / F.lit(float(per_second))

    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) for c in ("time", *COORDINATES)]
    rows = rows.where(finite[0] & finite[1] & finite[2] & finite[3]).withColumn("time", F.col("time") + F.lit(0.0))
    # The product may round across a grid time, so the neighbouring steps are tried too.
    near = F.floor(F.least(F.greatest("time", F.lit(-1.0)), F.lit(steps / per_second + 1.0)) * per_second)
    cell = F.when(grid(near + 1) <= F.col("time"), near + 1).when(grid(near) > F.col("time"), near - 1).otherwise(near)
    cell = F.least(F.greatest(cell, F.lit(-1)), F.lit(steps))
    ends = rows.withColumn("cell", cell.cast("int")).groupBy("part_id", "cell").agg(
        F.min("time").alias("t1"),
        F.max("time").alias("t0"),
        *[F.min_by(c, "time").alias(f"{c}1") for c in COORDINATES],
        *[F.max_by(c, "time").alias(f"{c}0") for c in COORDINATES],
    )
    before = Window.partitionBy("part_id").orderBy("cell")
    pairs = ends.select(
        "part_id", "cell", "t1", *[f"{c}1" for c in COORDINATES],
        *[F.lag(c).over(before).alias(c) for c in ("t0", *[f"{c}0" for c in COORDINATES])],
        F.lag("cell").over(before).alias("cell0"),
    )
    first = F.when((F.col("cell") >= 0) & (F.col("t1") == grid(F.col("cell"))), F.array("cell"))
    between = F.when(F.col("cell0").isNull(), first).otherwise(F.sequence(F.col("cell0") + 1, F.col("cell")))
    points = pairs.withColumn("k", F.explode(between)).withColumn("time", grid(F.col("k")))
    exact = F.col("t1") == F.col("time")
    part = (F.col("time") - F.col("t0")) / (F.col("t1") - F.col("t0"))
    return points.select(
        "part_id", "k", "time",
        *[F.when(exact, F.col(f"{c}1")).otherwise(F.col(f"{c}0") + (F.col(f"{c}1") - F.col(f"{c}0")) * part).alias(c) for c in COORDINATES],
        F.when(exact, F.lit(0.0)).otherwise(F.col("t1") - F.col("t0")).alias("gap"),
    )


def resample_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """All stored trajectories on one grid of 1/100 s."""
    return resample(particle_table(spark, folder))


def concentration(points: DataFrame, info: DataFrame, per_metre: int = CELLS_PER_METRE) -> DataFrame:
    """Number and mass of particles by time ``k`` and cubic cell ``ix, iy, iz``.

    ``info`` gives ``diameter`` and ``density`` by ``part_id``.  A particle without usable
    values counts in ``n`` but not in ``n_weighed`` and ``mass``.  Positions whose cell
    number exceeds 64 bits are left out.
    """
    size, density = F.col("diameter").cast("double"), F.col("density").cast("double")
    known = (size > 0) & (density > 0) & (size < float("inf")) & (density < float("inf"))
    mass = F.when(known, F.lit(math.pi / 6) * size * size * size * density)
    cells = {f"i{c[0]}": F.col(c) * per_metre for c in COORDINATES}
    for cell in cells.values():
        points = points.where((cell >= -(2.0**63)) & (cell < 2.0**63))
    weighed = points.join(info.select("part_id", mass.alias("mass")), "part_id", "left")
    return weighed.groupBy("k", *[F.floor(cell).alias(name) for name, cell in cells.items()]).agg(
        F.count("*").alias("n"), F.count("mass").alias("n_weighed"), F.coalesce(F.sum("mass"), F.lit(0.0)).alias("mass")
    )


def concentration_field(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Number and mass of particles by grid time and cell, from all stored trajectories."""
    return concentration(resample_trajectories(spark, folder), load_particle_info(spark, folder, root))
