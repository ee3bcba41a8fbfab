"""Online jobs: delimited files into an external keyed store, in parallel batches.

``load_delimited`` is the loader's online path: every file is read with the
collapsing reader, bound, converted and validated, keys are resolved (last
line wins, so every key is written exactly once), and the rows go to the
store through ``write_batched``.  Key resolution and the writer tasks share
one exchange on the partition key, and the sort that orders the window
also orders each writer's batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from keyline.operators.convert import parse_once, split_valid, typed_records, validate_rows, with_constants
from keyline.operators.metrics import load_metrics
from keyline.operators.sinks import (
    RECEIPT_SCHEMA,
    ParquetBatchStore,
    WriterFactory,
    read_receipts,
    send_batches,
    conform,
)
from keyline.plans.context import PARTICLE, TargetLoad, landing
from keyline.plans.offline import resolve_partitioned
from keyline.session import scratch_path, ship_package
from keyline.spec import TableSpec, load_spec

COLLAPSING = "MappedFile"


@dataclass
class OnlineLoad:
    """Outcome of an online load: batch receipts, line counts and rejected lines."""

    receipts: DataFrame
    typed: DataFrame
    key: Sequence[str]

    def metrics(self) -> DataFrame:
        """``rows_read, rows_valid, rows_rejected, distinct_keys`` of the load."""
        return load_metrics(self.typed, self.key)

    def rejects(self) -> DataFrame:
        """Lines that were not loaded, with the reason."""
        return validate_rows(self.typed)


def send_resolved(
    resolved: DataFrame,
    spec: TableSpec,
    open_writer: WriterFactory,
    batch_size: int = 1024,
    receipts_path: str | None = None,
) -> DataFrame:
    """Write rows already partitioned by partition key and sorted by primary key.

    Runs once, eagerly, and returns the receipts read back from
    ``receipts_path``.
    """
    spark = resolved.sparkSession
    ship_package(spark)
    path = receipts_path or scratch_path(spark, "receipts")
    rows = conform(resolved, spec).sortWithinPartitions(*spec.primary_key)
    rows.mapInArrow(send_batches(open_writer, batch_size), RECEIPT_SCHEMA).write.mode(
        "errorifexists"
    ).parquet(path)
    return read_receipts(spark, path, open_writer)


def load_delimited(
    lines: DataFrame,
    files: DataFrame,
    spec: TableSpec,
    names: Sequence[str],
    open_writer: WriterFactory,
    batch_size: int = 1024,
    reader: str = COLLAPSING,
    receipts_path: str | None = None,
    on_error: str = "reject",
    parallelism: int | None = None,
    constants: dict[str, object] | None = None,
) -> OnlineLoad:
    """Load the files' valid lines into a keyed store; every valid key is written once.

    The text is parsed once: the rows sent, the counts and the rejects come from the same records.

    ``parallelism`` is the number of writers; ``on_error`` and ``constants`` are
    those of :func:`~keyline.plans.offline.bulk_convert`.
    """
    constants = constants or {}
    typed = with_constants(typed_records(lines, files, spec, names, reader=reader), spec, constants)
    names = [*names, *constants]
    typed = parse_once(typed, names)
    valid, _ = split_valid(typed, on_error)
    resolved = resolve_partitioned(valid, spec, names, parallelism)
    receipts = send_resolved(resolved, spec, open_writer, batch_size, receipts_path)
    return OnlineLoad(receipts, typed, spec.primary_key)


def _particle_online(spark: SparkSession, folder: str, root: str | None) -> tuple[TableSpec, ParquetBatchStore, OnlineLoad]:
    """Load the trajectory inserts into the store under ``root``, with the load's counts and rejects beside it."""
    t = TargetLoad(landing(spark, folder), PARTICLE, ("insert",))
    root = root or scratch_path(spark, "online")
    store = ParquetBatchStore(f"{root}/store")
    load = load_delimited(t.land.lines, t.passing, t.spec, t.names, store)
    load.metrics().write.mode("append").parquet(f"{root}/counts")
    load.rejects().write.mode("append").parquet(f"{root}/rejects")
    return t.spec, store, load


def online_load_particles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store content after the online trajectory load, in declared column order.

    ``<root>/counts`` gets the numbers of lines read, valid and rejected, and of keys;
    ``<root>/rejects`` gets the rejected lines.
    """
    spec, store, _ = _particle_online(spark, folder, root)
    return conform(store.read(spark, spec.schema), spec)


def online_load_receipts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Batch receipts of the online trajectory load."""
    return _particle_online(spark, folder, root)[2].receipts


def write_batched_table(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of sending the stored particle table to a batched keyed store."""
    from keyline.operators.sinks import write_batched

    spec = load_spec(spark.read.parquet(f"{folder}/target_columns.parquet"), PARTICLE)
    store = ParquetBatchStore(scratch_path(spark, "store"))
    table = spark.read.parquet(f"{folder}/particle_table.parquet")
    return write_batched(table, spec, store)
