"""Writing loaded rows: sorted key-grouped table files and batched stores.

``write_sorted_table`` lays a keyed table out the way a keyed store's table
files are laid out: rows grouped by partition key (each key in exactly one
file) and ordered by the full primary key.  That is one hash exchange on the
partition key followed by a sort within partitions.

``write_batched`` sends rows to an external keyed store from parallel
writer tasks in bounded batches.  The store is reached through a
caller-supplied factory, opened once per task; Arrow batches cross into
Python once per batch, never per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.spec import TableSpec
from keyline.session import scratch_path, ship_package
from keyline.sources import storage

RECEIPT_SCHEMA = "partition int, batch int, rows int"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` in the table's declared column order and types; missing columns null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields
        ]
    )


def table_path(root: str, spec: TableSpec) -> str:
    """``<root>/<keyspace>/<table>``."""
    return f"{root.rstrip('/')}/{spec.keyspace}/{spec.table}"


def sorted_by_key(df: DataFrame, spec: TableSpec, num_partitions: int | None = None) -> DataFrame:
    """Rows hash-partitioned by partition key and sorted by primary key.

    Every partition key lands in exactly one partition.  A very large
    partition key therefore stays in one task; its sort spills to disk.
    """
    pk = list(spec.partition_key)
    parts = df.repartition(num_partitions, *pk) if num_partitions else df.repartition(*pk)
    return parts.sortWithinPartitions(*spec.primary_key)


def write_sorted_files(
    df: DataFrame,
    spec: TableSpec,
    path: str,
    num_partitions: int | None = None,
    partitioned: bool = False,
    ordered: bool = False,
) -> None:
    """Write ``df`` (already one row per key) as key-grouped, key-sorted Parquet files.

    ``partitioned`` says that every partition of ``df`` already holds whole
    partition keys (it comes out of an exchange on the partition key), so
    only the sort within partitions is added.  ``ordered`` says that the
    rows are also already sorted by primary key within partitions (they
    come out of the key-resolution window), so no sort is added at all.
    """
    out = conform(df, spec)
    if partitioned and ordered:
        pass
    elif partitioned:
        out = out.sortWithinPartitions(*spec.primary_key)
    else:
        out = sorted_by_key(out, spec, num_partitions)
    (
        out.write.option("maxRecordsPerFile", 0)
        .mode("errorifexists")
        .parquet(path)
    )


def render_delimited(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` text line per row: columns as text joined by ``sep``.

    Nulls become empty fields (the field is kept).  Numbers and timestamps use
    Spark's string form, which converts back to the same value: doubles and
    floats print enough digits to round-trip, timestamps print as
    ``yyyy-MM-dd HH:mm:ss[.ffffff]``.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as separator-delimited text files (one line per row)."""
    render_delimited(df, sep).write.mode("errorifexists").text(path)


class BatchWriter(Protocol):
    """One task's connection to a keyed store."""

    def write_batch(self, batch: pa.Table) -> None: ...

    def close(self) -> None: ...


#: Opens a writer for (partition, attempt); called once per task.
WriterFactory = Callable[[int, int], BatchWriter]


class ParquetBatchStore:
    """A keyed store kept as one Parquet file per (partition, batch).

    Writing a batch replaces the file of the same (partition, batch) as a
    whole, so a retried task rewrites its batches instead of adding copies:
    with deterministic input order, writes are idempotent.  The folder is a
    URI of shared storage, or a path that every executor has mounted.
    """

    def __init__(self, root: str):
        self.root = re.sub("^file:/+", "/", root)

    def __call__(self, partition: int, attempt: int) -> "_ParquetBatchWriter":
        return _ParquetBatchWriter(self.root, partition)

    def _batches(self) -> int:
        return sum(n.endswith(".parquet") and not n.startswith(".") for n in storage.file_names(self.root))

    def confirm(self, receipts: DataFrame) -> None:
        """Raise when the store holds fewer batches than ``receipts`` lists."""
        sent, held = receipts.count(), self._batches()
        if held < sent:
            raise FileNotFoundError(f"{sent} batches were written, but {self.root} holds {held}; is it shared storage?")

    def read(self, spark, schema=None) -> DataFrame:
        """The store's content; empty (with ``schema``) when nothing was written."""
        if not self._batches():
            if schema is None:
                raise FileNotFoundError(f"nothing was written to {self.root}")
            return spark.createDataFrame([], schema)
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"file:{self.root}" if self.root.startswith("/") else self.root)


class _ParquetBatchWriter:
    def __init__(self, root: str, partition: int):
        self.root = root
        self.partition = partition
        self.batch = 0

    def write_batch(self, batch: pa.Table) -> None:
        content = pa.BufferOutputStream()
        pq.write_table(batch, content)
        storage.write_file(f"{self.root}/part-{self.partition:05d}-{self.batch:06d}.parquet", [content.getvalue()])
        self.batch += 1

    def close(self) -> None:
        pass


def send_batches(open_writer: WriterFactory, batch_size: int):
    """The per-task body of a batched store write, for ``mapInArrow``.

    Opens one writer for the task, cuts the incoming Arrow batches into
    slices of ``batch_size`` rows (carrying the remainder over), flushes
    the last partial slice, and yields one receipt per slice written.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        writer = open_writer(partition, attempt)
        pending: pa.Table | None = None
        n = 0
        try:
            for rb in batches:
                if rb.num_rows == 0:
                    continue
                t = pa.Table.from_batches([rb])
                pending = t if pending is None else pa.concat_tables([pending, t])
                sizes = []
                while pending.num_rows >= batch_size:
                    writer.write_batch(pending.slice(0, batch_size))
                    pending = pending.slice(batch_size)
                    sizes.append(batch_size)
                if sizes:
                    yield _receipts(partition, n, sizes)
                    n += len(sizes)
            if pending is not None and pending.num_rows > 0:
                writer.write_batch(pending)
                yield _receipts(partition, n, [pending.num_rows])
        finally:
            writer.close()

    return run


def _receipts(partition: int, first: int, sizes: Sequence[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {
            "partition": pa.array([partition] * len(sizes), pa.int32()),
            "batch": pa.array(range(first, first + len(sizes)), pa.int32()),
            "rows": pa.array(sizes, pa.int32()),
        }
    )


def read_receipts(spark, path: str, open_writer: WriterFactory) -> DataFrame:
    """Receipts of a finished write, confirmed by the store where it can do so."""
    receipts = spark.read.schema(RECEIPT_SCHEMA).parquet(path)
    if hasattr(open_writer, "confirm"):
        open_writer.confirm(receipts)
    return receipts


def write_batched(
    df: DataFrame,
    spec: TableSpec,
    open_writer: WriterFactory,
    batch_size: int = 1024,
    parallelism: int | None = None,
    receipts_path: str | None = None,
) -> DataFrame:
    """Send ``df`` to a keyed store in batches of at most ``batch_size`` rows.

    Rows are grouped by partition key (all rows of one key go through one
    writer task) and ordered by primary key, so batch contents are
    deterministic and a retried task rewrites the same batches.  Every
    batch is flushed, including the last partial one.  The job runs once,
    eagerly; the receipts (``partition, batch, rows``) are written to
    ``receipts_path`` (default: a fresh folder under the checkpoint root) and
    returned read back from there.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    spark = df.sparkSession
    ship_package(spark)
    path = receipts_path or scratch_path(spark, "receipts")
    ordered = sorted_by_key(conform(df, spec), spec, parallelism)
    receipts = ordered.mapInArrow(send_batches(open_writer, batch_size), RECEIPT_SCHEMA)
    receipts.write.mode("errorifexists").parquet(path)
    return read_receipts(spark, path, open_writer)
