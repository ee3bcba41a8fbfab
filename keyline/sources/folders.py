"""Which folders make up a table, as a log of changes that readers and writers share.

A writer puts its rows into a new folder and then notes one *change*: folders that join
the table and folders that leave it.  The live folders are all that joined and never left.
A change is one small file that storage shows as a whole or not at all, so readers see a
load's rows all at once, and half-written folders are never read.

Changes don't depend on their order.  A load may add a folder while a compaction replaces
others: whichever is noted first, both hold.  Folders that left stay readable for those
who still read them until :meth:`FolderLog.purge`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDER = "struct<path:string,kind:string,day:date,n_files:bigint,n_rows:bigint>"
SCHEMA = f"change string, made_at timestamp_ntz, added array<{FOLDER}>, removed array<string>"

#: Folders that this process has made; no others are ever deleted.
_made: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A folder of a table: ``delta`` rows of one load or ``base`` rows of a compaction."""

    path: str
    kind: str = "delta"
    day: dt.date | None = None
    n_files: int | None = None
    n_rows: int | None = None


class FolderLog:
    """The folders of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_path(self, kind: str) -> str:
        """A folder of its own for a load or a compaction to write to; readers don't see it yet."""
        path = f"{self.root}/{kind}/{uuid.uuid4().hex}"
        _made.add(path)
        return path

    def parts_by_day(self, path: str, file_column: str) -> list[Folder]:
        """The parts ``day=...`` of a folder that this process wrote, one for each day, with their numbers of files and rows."""
        rows = self.spark.read.schema(f"{file_column} string, day date").parquet(path)  # a load may have no rows
        counts = rows.groupBy("day").agg(F.count_distinct(file_column).alias("n_files"), F.count("*").alias("n_rows"))
        found = [Folder(f"{path}/day={r['day']}", "delta", r["day"], r["n_files"], r["n_rows"]) for r in counts.collect()]
        self.own(found)
        return found

    def own(self, parts: list[Folder]) -> None:
        """Let :meth:`purge` delete these parts of a folder that this process wrote."""
        _made.update(f.path for f in parts)

    def changes(self) -> DataFrame:
        """All changes so far: ``change, made_at, added, removed``."""
        try:
            return self.spark.read.schema(SCHEMA).parquet(f"{self.root}/changes")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SCHEMA)

    def has(self, change: str) -> bool:
        """Whether a change of this name was noted, so that a repeated batch can skip its work."""
        return not self.changes().where(F.col("change") == change).isEmpty()

    def note(self, change: str, added: list[Folder], removed: list[Folder] | None = None) -> None:
        """Let folders join and leave the table at once."""
        row = (change, dt.datetime.now(), [asdict(f) for f in added], [f.path for f in removed or []])
        self.spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/changes")

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        changes = self.changes()
        added = changes.select(F.inline("added"))
        return added, changes.select(F.explode("removed").alias("path")).distinct()

    def live(self) -> list[Folder]:
        """The folders that readers see now: one for each load since the last compaction, and its result."""
        added, removed = self._parts()
        return [Folder(**r.asDict()) for r in added.join(removed, "path", "left_anti").distinct().orderBy("path").collect()]

    def read(self, schema: str, folders: list[Folder] | None = None) -> DataFrame:
        """Rows of the given folders, by default of the live ones."""
        paths = [f.path for f in (self.live() if folders is None else folders)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)

    def purge(self) -> None:
        """Delete the folders that left the table, as far as this process made them.

        Call it when nobody reads a state from before the last compaction any more.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for r in self._parts()[1].where(F.col("path").isin(list(_made))).collect():
            path = jvm.org.apache.hadoop.fs.Path(r["path"])
            path.getFileSystem(conf).delete(path, True)
            _made.discard(r["path"])
