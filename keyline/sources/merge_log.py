"""A keyed table kept as a log of writes and deletes, which readers resolve.

A load appends its own rows and touches nothing else: no stored row is read, moved or
written again, and rows need no shuffle on their way in.  Each entry carries its place in
the order of writes (``written_at``, then file name, then line), so the result does not
depend on when a load was appended, or how often:

* every column holds the latest value written to it (an update writes only its columns);
* a delete, of a row or of a whole key prefix, removes what was written before it;
* a key that is written again after a delete starts without its old values.

Readers aggregate the entries by primary key.  :meth:`MergeLog.compact` does so once for
all of them and keeps the place of every value and delete, so that late loads still find
theirs.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.sinks import conform, table_path
from keyline.sources.folders import Folder, FolderLog
from keyline.spec import TableSpec

#: Entries that one task sorts and resolves; their number sets how many tasks there are.
ENTRIES_PER_TASK = 100_000
PLACE = "struct<written_at:timestamp_ntz,file_name:string,line_no:bigint>"


def _all(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def _place(written_at: Column | None = None) -> Column:
    """A place in the order of writes; without a time, the one before all others."""
    if written_at is None:
        return F.struct(*(F.lit(None).alias(name) for name in ("written_at", "file_name", "line_no"))).cast(PLACE)
    return F.struct(written_at.cast("timestamp_ntz").alias("written_at"), "file_name", "line_no")


class MergeLog:
    """The log of one target under ``<root>/<keyspace>/<table>``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark, self.spec = spark, spec
        self.folders = FolderLog(spark, table_path(root, spec))
        self.values = [c for c in spec.columns if c not in spec.primary_key]
        declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        places = ", ".join(f"`{c}`: {PLACE}" for c in self.values)
        # Of an entry: the place of its write, of its delete, the columns that it writes,
        # and the places of its values where a compaction has gathered them from several writes.
        self.schema = f"{declared}, _written {PLACE}, _deleted {PLACE}, _bound array<string>, _places struct<{places}>"

    def _write(self, entries: DataFrame, kind: str) -> Folder:
        types = self.spark.createDataFrame([], self.schema).schema
        there = set(entries.columns)
        path = self.folders.new_path(kind)
        entries.select(*((F.col(f.name) if f.name in there else F.lit(None)).cast(f.dataType).alias(f.name) for f in types)).write.parquet(path)
        return Folder(path, kind)

    def append_table(self, table: DataFrame) -> None:
        """Add rows that were there before all loads: every write and delete comes after them."""
        entries = conform(table, self.spec).withColumns({"_written": _place(), "_bound": F.array(*map(F.lit, self.values))})
        self.folders.note(uuid.uuid4().hex, [self._write(entries, "base")])

    def append(self, rows: DataFrame, written_at: Column, change: str | None = None) -> None:
        """Add the valid lines of landed files, in one scan and without a shuffle.

        ``rows`` has ``file_name, line_no, mode, columns`` (those that the line binds) and
        typed columns.  Lines of mode ``delete`` bind the key or a prefix of it.  All
        become visible together.  A ``change`` that the log already has is not repeated.
        """
        if change and self.folders.has(change):
            return
        deletes, place = F.col("mode") == "delete", _place(written_at)
        entries = rows.withColumns({"_written": F.when(~deletes, place), "_deleted": F.when(deletes, place), "_bound": F.col("columns")})
        self.folders.note(change or uuid.uuid4().hex, [self._write(entries, "delta")])

    def _wide_deletes(self, entries: DataFrame) -> list[tuple[list[str], DataFrame]]:
        """The last delete of every key prefix, for each length of prefix.

        Parquet keeps how many nulls a row group has, so only files with such deletes are read.
        """
        found, clustering = [], list(self.spec.clustering_key)
        for n in range(len(clustering)):
            prefix = [*self.spec.partition_key, *clustering[:n]]
            wide = _all([F.col(k).isNotNull() for k in prefix] + [F.col(k).isNull() for k in clustering[n:]])
            found.append((prefix, entries.where(wide).groupBy(*prefix).agg(F.max("_deleted").alias("_deleted"))))
        return found

    def _resolved(self, entries: DataFrame) -> DataFrame:
        """One row per key: places of its last write and delete, and each column's last value with its place."""
        key = list(self.spec.primary_key)
        # Entries are dealt out and sorted as they are stored.  Their cells, which each carry a
        # place, are made only while a task aggregates its bounded part of the keys.
        tasks = max(self.spark.sparkContext.defaultParallelism, math.ceil(entries.count() / ENTRIES_PER_TASK))
        dealt = entries.where(_all([F.col(k).isNotNull() for k in key])).withColumn("_slot", F.hash(*key)).repartition(tasks, "_slot")
        cells = []
        for c in self.values:
            place = F.when(F.col("_places").isNotNull(), F.col(f"_places.`{c}`")).otherwise(F.col("_written"))
            cells.append(F.when(F.array_contains("_bound", c), F.struct(place.alias("place"), F.col(c).alias("value"))))
        last = [F.max(cell).alias(c) for c, cell in zip(self.values, cells, strict=True)]
        rows = dealt.groupBy("_slot", *key).agg(F.max("_written").alias("_written"), F.max("_deleted").alias("_deleted"), *last).drop("_slot")
        for prefix, deletes in self._wide_deletes(entries):
            rows = rows.join(deletes.withColumnRenamed("_deleted", "_wide"), prefix, "left")
            rows = rows.withColumn("_deleted", F.greatest("_deleted", "_wide")).drop("_wide")
        after = lambda place: place.isNotNull() & (F.col("_deleted").isNull() | (place > F.col("_deleted")))
        held = {c: F.when(after(F.col(f"`{c}`.place")), F.col(c)) for c in self.values}
        return rows.withColumns(held | {"_written": F.when(after(F.col("_written")), F.col("_written"))})

    def read(self, write_times: bool = False) -> DataFrame:
        """The table: one row per surviving key, in declared columns.

        ``write_times`` adds a list of when each value column was written, in declared
        order; null where no load has written it since the key began.
        """
        rows = self._resolved(self.folders.read(self.schema)).where(F.col("_written").isNotNull())
        columns = [F.col(f"`{c}`.value" if c in self.values else f"`{c}`").alias(c) for c in self.spec.columns]
        times = F.array(*(F.col(f"`{c}`.place.written_at") for c in self.values)).alias("write_times")
        return rows.select(*columns, *([times] if write_times else []))

    def compact(self) -> None:
        """Replace the live folders by one with a row per key, while loads go on.

        Deletes stay in it, since a load that is still to come may hold older writes.
        """
        folded = self.folders.live()
        entries = self.folders.read(self.schema, folded)
        rows = self._resolved(entries)
        bound = F.array_compact(F.array(*(F.when(F.col(c).isNotNull(), F.lit(c)) for c in self.values)))
        places = F.struct(*(F.col(f"`{c}`.place").alias(c) for c in self.values))
        values = [F.col(f"`{c}`.value" if c in self.values else f"`{c}`").alias(c) for c in self.spec.columns]
        base = rows.select(*values, "_written", "_deleted", bound.alias("_bound"), places.alias("_places"))
        for _, deletes in self._wide_deletes(entries):
            base = base.unionByName(deletes, allowMissingColumns=True)
        self.folders.note(uuid.uuid4().hex, [self._write(base, "base")], folded)
