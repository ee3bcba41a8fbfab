"""The landing zone: raw lines, the file manifest, the catalog and the run log.

Files arrive as stored lines (``file_name, line_no, line``).  Each file is
announced in a manifest row that names its target table, its mode
(insert, update or delete), the bound columns in field order, the separator
and the reader.  The catalog declares the target tables, one row per column.
The run log records earlier load runs of files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.session import spread_partitions

LINES_SCHEMA = "file_name string, line_no bigint, line string"
#: Neighbouring lines of a file that :func:`in_chunks` keeps together.
CHUNK_LINES = 50_000
MANIFEST_COLUMNS = ["file_name", "target", "mode", "columns", "sep", "reader", "landed_at"]


@dataclass
class Landing:
    """DataFrames of one landing zone."""

    lines: DataFrame
    files: DataFrame
    catalog: DataFrame
    load_log: DataFrame | None = None
    #: The checked manifest, computed once per landing zone (file-level).
    _checked: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Landing":
        """Read the landing tables stored as Parquet under ``folder``."""
        def table(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder}/{name}.parquet")

        return cls(
            lines=spread_partitions(table("dump_lines")),
            files=table("dump_files"),
            catalog=table("target_columns"),
            load_log=table("load_log"),
        )

    def manifest(self) -> DataFrame:
        """One row per distinct landed file.

        A notice repeated as an identical row names the same file once.
        """
        return manifest(self.files)

    def distinct_lines(self) -> DataFrame:
        """Stored lines with each (file_name, line_no) once."""
        return distinct_lines(self.lines)


def manifest(files: DataFrame) -> DataFrame:
    """One row per distinct ``file_name`` of a manifest table (notices of a file are identical)."""
    return files.select(*MANIFEST_COLUMNS).distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once.

    Copies of a stored line are identical, so grouping on all three columns
    keeps one of them.  The hash aggregate combines copies map-side before the
    shuffle, so a line stored many times costs one row per task.
    """
    return lines.select("file_name", "line_no", "line").distinct()


def in_chunks(lines: DataFrame) -> DataFrame:
    """Lines dealt out by file and ``_chunk``, so that copies of a line meet in one task.

    What is parsed and deduplicated behind this shuffle by ``file_name``, ``_chunk`` and others
    needs no further one, and tasks stay the same size however large the stored files are.
    """
    return lines.withColumn("_chunk", F.floor(F.col("line_no") / CHUNK_LINES)).repartition("file_name", "_chunk")
