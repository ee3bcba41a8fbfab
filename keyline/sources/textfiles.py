"""Reading character-separated text files as numbered lines, and writing them.

``spark.read.text`` splits files on LF, CRLF or CR, in parallel across file
splits, but gives no line numbers.  Numbers are rebuilt without a global
sort: each split's line count is aggregated (one row per split), the counts
are turned into offsets by file (a window over that small table), and each
line's number is its split's offset plus its rank inside the split, taken
from ``monotonically_increasing_id`` (consecutive within a split).

Counting the lines of each split reads the text a second time.  Loads that only
need the order of lines ask for positions instead, which the first read gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.session import BROADCAST_MAX_ROWS, materialize, ship_package
from keyline.sources import storage

#: Names that Spark would not read again: hidden ones, and those that leave the folder.
_UNREADABLE = re.compile(r"(^|/)([._/]|$)")


def read_lines(
    spark: SparkSession, path: str | list[str], number_across_files: bool = False, numbered: bool = True
) -> DataFrame:
    """``file_name, line_no, line`` for every line of the text files at ``path``, sub-folders included.

    ``line_no`` is 1-based within each file, blank lines counted.  With
    ``number_across_files`` the files are taken in the order of their part numbers
    as one text and numbered through (for outputs written as ordered part files).
    Without ``numbered`` it is the line's position instead, a struct that sorts as the
    number would, and the text is read only once.
    Empty files give no lines; a missing path is an error.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    if not numbered:
        return raw.select("file_name", F.struct("_block", "_mid").alias("line_no"), "line")
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_mid0")
    )
    scope = [] if number_across_files else ["file_name"]
    # Part 100000 comes after part 99999, whose name is shorter.
    w = Window.partitionBy(*scope).orderBy(F.length("file_name"), "file_name", "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select("file_name", "_block", "_mid0", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    # There are about as many splits as files; the text itself then stays where it is read.
    if text_files(spark, path).limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        offsets = F.broadcast(offsets)
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_mid") - F.col("_mid0") + 1).cast("long").alias("line_no"),
        "line",
    )


def text_files(spark: SparkSession, path: str | list[str], sep: str = ",", reader: str = "NIO") -> DataFrame:
    """``file_name, sep, reader`` of every text file at ``path``, from a listing: no file is read."""
    if len(sep) != 1:
        raise ValueError("the separator must be exactly one character")
    if reader not in ("NIO", "MappedFile"):
        raise ValueError("reader must be 'NIO' or 'MappedFile'")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return listed.select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(sep).alias("sep"), F.lit(reader).alias("reader")
    )


def name_below(spark: SparkSession, folder: str) -> Column:
    """``file_name``, the URI of a file, as the file's path below ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    top = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    # In a URI's path a plus sign stands for itself.
    full = F.url_decode(F.replace(F.parse_url("file_name", F.lit("PATH")), F.lit("+"), F.lit("%2B")))
    return F.substr(full, F.lit(len(top.rstrip("/")) + 2))


def write_texts(lines: DataFrame, folder: str) -> DataFrame:
    """Write one text file per ``file_name`` below ``folder``: its lines by ``line_no``, each ended by LF.

    ``line`` is text or bytes; null is an empty line.  A (file_name, line_no) given twice is
    written once.  Returns ``file_name, n_lines`` of the files written.

    Each file is written by one task, which streams it: a large file takes long but not
    much memory.  Files appear whole, so a task that is repeated replaces its own.
    """
    spark = lines.sparkSession
    ship_package(spark)
    where, path = storage.locate(folder)
    where.create_dir(path, recursive=True)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
        last = None
        for b in batches:
            names, start = pc.run_end_encode(b.column("file_name")), 0
            for name, end in zip(names.values.to_pylist(), names.run_ends.to_pylist(), strict=True):
                number = b.column("line_no").slice(start, end - start).to_numpy()
                first = np.r_[last != (name, number[0]), number[1:] != number[:-1]]
                yield name, b.column("line").slice(start, end - start).filter(pa.array(first)).to_pylist()
                last, start = (name, number[-1]), end

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, parts in groupby(runs(batches), itemgetter(0)):
            if _UNREADABLE.search(name):
                raise ValueError(f"{name!r} can't be the name of a text file below a folder")
            n_lines = []

            def text(parts=parts, n_lines=n_lines) -> Iterator[bytes]:
                for _, part in parts:
                    n_lines.append(len(part))
                    yield b"".join(line + b"\n" for line in part)

            storage.write_file(f"{folder}/{name}", text())
            yield pa.RecordBatch.from_pydict({"file_name": [name], "n_lines": pa.array([sum(n_lines)], pa.int64())})

    line = F.coalesce(F.col("line").cast("binary"), F.lit(b"")).alias("line")
    rows = lines.select("file_name", F.col("line_no").cast("long").alias("line_no"), line)
    ordered = rows.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    return materialize(ordered.mapInArrow(write, "file_name string, n_lines long"), "written-texts")


def scan_text(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    reader: str = "NIO",
    keep_trailing_empty: bool = False,
) -> DataFrame:
    """``file_name, line_no, line, fields`` of every kept line of delimited text files.

    ``reader`` is ``"NIO"`` (empty interior fields kept, trailing ones
    dropped unless ``keep_trailing_empty``, blank lines skipped) or
    ``"MappedFile"`` (separator runs count as one).  The separator is one
    literal character.
    """
    from keyline.operators.scan import records

    files = text_files(spark, path, sep, reader)
    found = records(read_lines(spark, path), files, keep_trailing_empty=keep_trailing_empty)
    return found.select("file_name", "line_no", "line", "fields")
