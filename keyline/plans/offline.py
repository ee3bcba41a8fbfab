"""Offline jobs: delimited files to a keyed, sorted table.

``bulk_convert`` is the loader's offline path: scan, bind, convert,
validate, resolve keys (last line wins) and write the table as key-grouped,
key-sorted Parquet files, merging into the table's latest version when one
exists.  Its plan has a single shuffle on the partition key when the table
is new: the key resolution (a window over the primary key) and the sort of
the table files share one exchange and one sort.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import keyed
from keyline.operators.convert import parse_once, split_valid, typed_records, with_constants
from keyline.operators.sinks import conform, render_delimited
from keyline.plans.context import PARTICLE, PARTICLE_INFO, TargetLoad, landing
from keyline.session import scratch_path
from keyline.sources.tables import KeyedTable
from keyline.sources.textfiles import read_lines
from keyline.spec import TableSpec, load_spec


def resolve_partitioned(
    valid: DataFrame, spec: TableSpec, names: Sequence[str], parallelism: int | None = None
) -> DataFrame:
    """Last valid line per primary key, hash-partitioned by partition key.

    The exchange on the partition key also satisfies the window over the
    primary key, so the rows come out grouped by partition key and sorted
    by primary key with a single shuffle and a single sort.  ``parallelism``
    sets the number of partitions.
    """
    cols = list(dict.fromkeys([*names, "file_name", "line_no"]))
    parts = valid.select(*cols).repartition(*([parallelism] if parallelism else []), *spec.partition_key)
    return keyed.last_per_key(parts, spec.primary_key).select(*names)


def bulk_convert(
    lines: DataFrame,
    files: DataFrame,
    spec: TableSpec,
    names: Sequence[str],
    root: str,
    on_error: str = "reject",
    reader: str | None = None,
    rejects_path: str | None = None,
    constants: dict[str, object] | None = None,
) -> KeyedTable:
    """Load the files' valid lines into the keyed table under ``root``.

    ``files`` are the passing file notices (``file_name, sep, reader,
    columns``).  With ``on_error="fail"`` every line is checked before
    anything is written and the first invalid one stops the load; with
    ``"reject"`` invalid lines are left out (and written to
    ``rejects_path`` when given).  An existing table keeps its rows and
    unbound columns: a key in both takes the loaded bound columns.  The new
    version is committed only once complete.  ``constants`` gives columns that no
    field is bound to one value in every loaded row.
    """
    constants = constants or {}
    typed = with_constants(typed_records(lines, files, spec, names, reader=reader), spec, constants)
    names = [*names, *constants]
    if rejects_path or on_error == "fail":
        typed = parse_once(typed, names)
    valid, rejects = split_valid(typed, on_error)
    if rejects_path:
        rejects.write.mode("errorifexists").parquet(rejects_path)
    table = KeyedTable(lines.sparkSession, root, spec)
    resolved = resolve_partitioned(valid, spec, names)
    existing = table.read()
    if existing is None:
        # The window leaves rows sorted by primary key (float keys compared
        # as Spark compares them: -0.0 equals 0.0, NaN last), so the table
        # files need no second sort.
        table.commit(resolved, note="bulk load", partitioned=True, ordered=True)
        return table
    # The merge is partitioned by the full key, so the write groups it by partition key again.
    merged = keyed.merge_columns(existing, resolved, spec.primary_key, list(names), spec.columns)
    table.commit(merged, note="bulk load into existing table")
    return table


def _particle_inserts(spark: SparkSession, folder: str) -> TargetLoad:
    return TargetLoad(landing(spark, folder), PARTICLE, ("insert",))


def bulk_convert_particles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All passing trajectory insert files into the particle table, read back.

    Rejected lines go to a new folder under ``<root>/rejects``.
    """
    t = _particle_inserts(spark, folder)
    root = root or scratch_path(spark, "tables")
    rejects = f"{root}/rejects/load={uuid.uuid4().hex}"
    return bulk_convert(t.land.lines, t.passing, t.spec, t.names, root, rejects_path=rejects).read()


def validate_or_fail(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fail-mode bulk conversion: any invalid line stops it before anything is written."""
    t = _particle_inserts(spark, folder)
    root = root or scratch_path(spark, "tables")
    return bulk_convert(t.land.lines, t.passing, t.spec, t.names, root, on_error="fail").read()


def bulk_convert_into_existing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The trajectory insert load added to a copy of the stored particle table."""
    t = _particle_inserts(spark, folder)
    root = root or scratch_path(spark, "tables")
    table = KeyedTable(spark, root, t.spec)
    if table.current() is None:
        stored = spark.read.parquet(f"{folder}/particle_table.parquet")
        table.commit(stored, note="initial copy")
    return bulk_convert(t.land.lines, t.passing, t.spec, t.names, root).read()


def load_particle_info(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Space-aligned particle attribute files into the per-particle info table."""
    t = TargetLoad(landing(spark, folder), PARTICLE_INFO, ("insert",))
    root = root or scratch_path(spark, "tables")
    return bulk_convert(t.land.lines, t.passing, t.spec, t.names, root).read()


def write_sorted_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored particle table written as key-grouped, key-sorted files, read back."""
    spec = load_spec(spark.read.parquet(f"{folder}/target_columns.parquet"), PARTICLE)
    root = root or scratch_path(spark, "tables")
    table = KeyedTable(spark, root, spec)
    table.commit(spark.read.parquet(f"{folder}/particle_table.parquet"), note="copy")
    return table.read()


def render_reload_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Render the particle table to comma-separated text and load it back.

    The text is rendered in declared column order (nulls as empty fields),
    read back as numbered lines and loaded exactly as a trajectory insert
    file binding all declared columns would be.
    """
    catalog = spark.read.parquet(f"{folder}/target_columns.parquet")
    spec = load_spec(catalog, PARTICLE)
    text_path = scratch_path(spark, "render")
    stored = conform(spark.read.parquet(f"{folder}/particle_table.parquet"), spec)
    render_delimited(stored, ",").write.text(text_path)
    lines = read_lines(spark, text_path)
    files = lines.select("file_name").distinct().select(
        "file_name",
        F.lit(PARTICLE).alias("target"),
        F.lit("insert").alias("mode"),
        F.array(*[F.lit(c) for c in spec.columns]).alias("columns"),
        F.lit(",").alias("sep"),
        F.lit("NIO").alias("reader"),
    )
    root = scratch_path(spark, "tables")
    return bulk_convert(lines, files, spec, spec.columns, root).read()
