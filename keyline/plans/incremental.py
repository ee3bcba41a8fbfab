"""Incremental jobs: applying update, delete and insert files to a stored table.

``replay`` applies files in landing order (then file name, then line
number) without looping over files: every valid line becomes an event
with a sequence ``(landed_at, file_name, line_no)``, and the final state of
each key follows from a few aggregates per key:

* the latest delete of the key (a row delete, or a delete of its whole
  partition key), ``D``;
* per column, the latest write that binds it, ``W_c`` (kept once for columns that
  all files bind together);
* the latest write of any column, ``W``.

A key survives if it was written after ``D`` (or existed and was never
deleted); a column holds ``W_c`` if that write came after ``D``, else its
stored value if the key was never deleted, else null.  That is one
aggregation keyed by primary key, one (small) aggregation keyed by
partition key, and one full outer join with the stored table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import keyed
from keyline.operators.convert import POS_PREFIX
from keyline.plans.context import PARTICLE, TargetLoad, checked_files, landing
from keyline.plans.runs import pending
from keyline.session import scratch_path
from keyline.sources.landing import Landing
from keyline.sources.merge_log import MergeLog
from keyline.sources.tables import KeyedTable
from keyline.spec import TableSpec

ALL_MODES = ("insert", "update", "delete")
LOG_SCHEMA = "run_id bigint, file_name string, started_at timestamp_ntz, finished_at timestamp_ntz, status string"


def _bound(c: str, names: Sequence[str]) -> Column:
    """True where the line's file binds column ``c``."""
    return F.col(POS_PREFIX + c).isNotNull() if c in names else F.lit(False)


def _all(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _bound_together(t: TargetLoad, columns: Sequence[str]) -> list[list[str]]:
    """``columns`` in groups of which every file binds all or none.

    Only distinct sets of column names reach the driver.
    """
    bound = F.array_sort(F.array_intersect("columns", F.array(*map(F.lit, columns)))) if columns else F.array()
    sets = [r[0] for r in t.passing.select(bound).distinct().collect()]
    groups: dict[tuple[bool, ...], list[str]] = {}
    for c in columns:
        groups.setdefault(tuple(c in s for s in sets), []).append(c)
    return list(groups.values())


def stored_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return spark.read.parquet(f"{folder}/particle_table.parquet").select(*spec.columns)


def apply_updates(table: DataFrame, t: TargetLoad) -> DataFrame:
    """Apply the last valid update line per key; only its bound columns change."""
    spec = t.spec
    key = spec.primary_key
    updates = t.valid()
    values = [c for c in t.names if c not in key]
    winners = keyed.last_per_key(
        updates.select(*key, *values, *[POS_PREFIX + c for c in values], "file_name", "line_no"), key
    )
    presence = {c: _bound(c, t.names) for c in values}
    return keyed.merge_columns(table, winners, key, values, spec.columns, presence)


def apply_deletes(table: DataFrame, t: TargetLoad) -> DataFrame:
    """Remove whole partition keys or single rows named by valid delete lines."""
    spec = t.spec
    deletes = t.valid()
    out = table
    pk = list(spec.partition_key)
    ck = list(spec.clustering_key)
    for n in range(len(ck) + 1):
        prefix = pk + ck[:n]
        exact = [_bound(c, t.names) for c in prefix] + [~_bound(c, t.names) for c in ck[n:]]
        keys = deletes.where(_all(exact))
        out = keyed.delete_by_key(out, keys.select(*prefix), prefix)
    return out


def replay(table: DataFrame, t: TargetLoad) -> DataFrame:
    """Apply every valid line of ``t``'s files to ``table`` in landing order."""
    spec = t.spec
    key = spec.primary_key
    pk = list(spec.partition_key)
    ck = list(spec.clustering_key)
    values = [c for c in spec.columns if c not in key and c in t.names]
    groups = _bound_together(t, values)
    write_of = {c: f"_w{i}" for i, group in enumerate(groups) for c in group}
    ev = t.valid().withColumn("_seq", F.struct("landed_at", "file_name", "line_no"))
    is_write = F.col("mode") != "delete"
    full_key = _all([_bound(c, t.names) for c in key])
    per_key = ev.where(is_write | full_key).groupBy(*key).agg(
        F.max(F.when(is_write, F.col("_seq"))).alias("_w"),
        F.max(F.when(~is_write, F.col("_seq"))).alias("_dk"),
        *[
            F.max(F.when(is_write & _bound(group[0], t.names), F.struct("_seq", *group))).alias(write_of[group[0]])
            for group in groups
        ],
    )
    prefix_deletes = []
    for n in range(len(ck)):
        prefix = pk + ck[:n]
        exact = [_bound(c, t.names) for c in prefix] + [~_bound(c, t.names) for c in ck[n:]]
        d = (
            ev.where(~is_write & _all(exact))
            .groupBy(*prefix)
            .agg(F.max("_seq").alias(f"_dp{n}"))
        )
        prefix_deletes.append((prefix, f"_dp{n}", d))
    base = table.select(*spec.columns).withColumn("_base", F.lit(True))
    ev_side = per_key.select(*[F.col(k).alias(f"_k_{k}") for k in key], *[c for c in per_key.columns if c not in key])
    joined = base.join(ev_side, [base[k] == ev_side[f"_k_{k}"] for k in key], "full_outer")
    joined = joined.select(
        *[F.coalesce(F.col(f"_k_{k}"), F.col(k)).alias(k) for k in key],
        *[c for c in joined.columns if c not in key and not c.startswith("_k_")],
    )
    dels = [F.col("_dk")]
    for prefix, name, d in prefix_deletes:
        joined = joined.join(d, prefix, "left")
        dels.append(F.col(name))
    deleted = F.greatest(*dels, F.lit(None).cast(ev.schema["_seq"].dataType))
    joined = joined.withColumn("_d", deleted)
    exists = F.col("_base").isNotNull()
    no_delete = F.col("_d").isNull()
    alive = (F.col("_w").isNotNull() & (no_delete | (F.col("_w") > F.col("_d")))) | (exists & no_delete)
    out = []
    for c in spec.columns:
        if c in key:
            out.append(F.col(c))
        elif c in values:
            w = F.col(write_of[c])
            out.append(
                F.when(w.isNotNull() & (no_delete | (w["_seq"] > F.col("_d"))), w[c])
                .when(no_delete & exists, F.col(c))
                .alias(c)
            )
        else:
            out.append(F.when(no_delete & exists, F.col(c)).alias(c))
    return joined.where(alive).select(*out)


def _particle_files(land: Landing, files: DataFrame | None = None) -> TargetLoad:
    return TargetLoad(land, PARTICLE, ALL_MODES, files=files)


def apply_update_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored particle table with the landed update files applied."""
    t = TargetLoad(landing(spark, folder), PARTICLE, ("update",))
    return apply_updates(stored_table(spark, folder, t.spec), t)


def apply_delete_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored particle table with the landed delete files applied."""
    t = TargetLoad(landing(spark, folder), PARTICLE, ("delete",))
    return apply_deletes(stored_table(spark, folder, t.spec), t)


def replay_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed trajectory file applied to the stored table in landing order."""
    t = _particle_files(landing(spark, folder)).parse_once()
    return replay(stored_table(spark, folder, t.spec), t)


def merge_on_read_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored table and every landed trajectory file as a log, resolved on read, with write times."""
    t = _particle_files(landing(spark, folder))
    log = MergeLog(spark, root or scratch_path(spark, "logs"), t.spec)
    log.append_table(stored_table(spark, folder, t.spec))
    log.append(t.valid(), F.col("landed_at"))
    return log.read(write_times=True)


def recorded_runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs that loads recorded under ``root``."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/load_log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def record_runs(root: str, files: DataFrame, started: dt.datetime, log: DataFrame) -> None:
    """Add one run for each of ``files`` (``file_name, status``), finished now, to the log under ``root``.

    Run ids follow the greatest one in ``log``.
    """
    last = log.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
    files.select(
        (F.lit(last + 1) + F.monotonically_increasing_id()).cast("long").alias("run_id"),
        "file_name",
        F.lit(started).cast("timestamp_ntz").alias("started_at"),
        F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("finished_at"),
        "status",
    ).write.mode("append").parquet(f"{root}/load_log")


def restart_after_stop(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
) -> DataFrame:
    """Apply only the files without a committed run, then record their runs.

    The stored table holds the effect of every committed run.  The files
    still pending are applied in landing order in one job, the result is
    committed as a new table version under ``root`` (which starts as a copy
    of the stored table), and then one committed run per applied file is
    appended to ``<root>/load_log``.  Runs recorded there count as
    committed on the next restart, so restarting again changes nothing.
    """
    land = landing(spark, folder)
    root = root or scratch_path(spark, "tables")
    t0 = _particle_files(land)
    table = KeyedTable(spark, root, t0.spec)
    if table.current() is None:
        table.commit(stored_table(spark, folder, t0.spec), note="initial copy")
    own_log = recorded_runs(spark, root)
    log = land.load_log.select(*own_log.columns).unionByName(own_log)
    todo = pending(land.manifest(), log).select("file_name")
    files = checked_files(land).join(todo, "file_name", "left_semi")
    t = _particle_files(land, files).parse_once()
    started = dt.datetime.now()
    result = replay(table.read_or_empty(), t)
    table.commit(result, note="restart")
    record_runs(root, t.passing.select("file_name", F.lit("committed").alias("status")), started, log)
    return table.read()


def verify_loaded_table(spark: SparkSession, folder: str) -> DataFrame:
    """Expected keys from committed insert files that are missing or differ in the stored table."""
    land = landing(spark, folder)
    committed = land.load_log.where(F.col("status") == "committed").select("file_name").distinct()
    files = checked_files(land).join(committed, "file_name", "left_semi")
    t = TargetLoad(land, PARTICLE, ("insert",), files=files)
    key = t.spec.primary_key
    valid = t.valid().select(*t.names, "file_name", "line_no")
    expected = keyed.last_per_key(valid, key).select(*t.names)
    stored = stored_table(spark, folder, t.spec).select(
        *[F.col(c).alias(f"_s_{c}") for c in t.names], F.lit(True).alias("_found")
    )
    joined = expected.join(stored, [expected[k] == stored[f"_s_{k}"] for k in key], "left")
    n_diff = sum(
        (~F.col(c).eqNullSafe(F.col(f"_s_{c}"))).cast("int") for c in t.names
    )
    return (
        joined.withColumn("_n", n_diff)
        .where(F.col("_found").isNull() | (F.col("_n") > 0))
        .select(
            *key,
            F.when(F.col("_found").isNull(), F.lit("missing")).otherwise(F.lit("changed")).alias("issue"),
            F.when(F.col("_found").isNull(), F.lit(0)).otherwise(F.col("_n")).cast("int").alias("n_diff"),
        )
    )


__all__: Sequence[str] = [
    "apply_delete_files",
    "apply_update_files",
    "merge_on_read_table",
    "replay_manifest",
    "restart_after_stop",
    "verify_loaded_table",
]
