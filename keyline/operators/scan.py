"""Splitting stored lines into positional fields.

Two readers exist:

* the default (delimited) reader keeps leading and interior empty fields,
  drops trailing ones and skips lines that are empty or made only of
  characters up to U+0020;
* the collapsing reader drops every empty field, so separator runs count as
  one, and skips lines with no field left.  It suits space-aligned dumps.

Both remove one final carriage return and split on the file's separator as a
literal character.  No quoting, escaping, trimming or header handling is done.
All of this is a projection over the lines joined to their file notices:
no shuffle beyond the (broadcast) join with the file-level table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions.text import (
    count_tokens,
    is_blank,
    split_collapsed,
    split_delimited,
    strip_final_cr,
)
from keyline.session import broadcast_if_small

COLLAPSING = "MappedFile"


def collapsing(reader: Column) -> Column:
    """True where a file is read with the collapsing reader."""
    return F.coalesce(reader == F.lit(COLLAPSING), F.lit(False))


def attach_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the files listed in ``files`` (an inner join on ``file_name``).

    ``files`` is file-level (one row per file), so it is broadcast when its
    row count is under the bound and shuffle-joined otherwise.
    """
    return lines.join(broadcast_if_small(files), "file_name")


def kept(text: Column, sep: Column, collapse: Column) -> Column:
    """Whether a reader keeps an already CR-stripped line.

    The delimited reader skips blank lines; the collapsing reader skips
    lines with no character other than the separator.  Neither test needs
    the split, so filtering on it never repeats the split.
    """
    return F.when(collapse, F.btrim(text, sep) != "").otherwise(~is_blank(text))


def split_fields(text: Column, sep: Column, collapse: Column, keep_trailing_empty: bool = False) -> Column:
    """Fields of an already CR-stripped, kept line."""
    return F.when(collapse, split_collapsed(text, sep)).otherwise(split_delimited(text, sep, keep_trailing_empty))


def records(
    lines: DataFrame, files: DataFrame, reader: str | None = None, keep_trailing_empty: bool = False
) -> DataFrame:
    """Kept records of the listed files, split by each file's reader.

    ``files`` needs ``file_name``, ``sep`` and ``reader``; its other columns
    are carried along.  ``reader`` forces one reader for every file
    (``"MappedFile"`` or ``"NIO"``); ``keep_trailing_empty`` is for the
    default one.  Adds ``fields`` and keeps ``line`` exactly as stored.
    """
    joined = attach_files(lines, files)
    collapse = collapsing(F.lit(reader) if reader else F.col("reader"))
    text = strip_final_cr(F.col("line"))
    return joined.where(kept(text, F.col("sep"), collapse)).withColumn(
        "fields", split_fields(text, F.col("sep"), collapse, keep_trailing_empty)
    )


def scan_files(lines: DataFrame, files: DataFrame, reader: str) -> DataFrame:
    """``file_name, line_no, fields`` of the files that use ``reader``.

    A (file_name, line_no) stored twice gives one record: copies are
    identical, so a hash ``distinct`` drops them.
    """
    chosen = files.where(collapsing(F.col("reader")) == (reader == COLLAPSING))
    return (
        records(lines, chosen.select("file_name", "sep", "reader"))
        .select("file_name", "line_no", "fields")
        .distinct()
    )


def scan_delimited(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Records of files read with the default reader (``NIO`` or none)."""
    return scan_files(lines, files, "NIO")


def scan_collapsed(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Records of files read with the collapsing reader (``MappedFile``)."""
    return scan_files(lines, files, COLLAPSING)


def probe_field_count(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each file's record width: non-empty tokens on its first non-blank line.

    One aggregation keyed by file: ``min_by(width, line_no)`` has a
    fixed-width buffer, so it runs as a hash aggregate with a map-side
    partial step and a large file costs one row per task before the shuffle.
    """
    joined = attach_files(lines, files.select("file_name", "sep"))
    text = strip_final_cr(F.col("line"))
    return (
        joined.where(~is_blank(text))
        .groupBy("file_name")
        .agg(F.min_by(count_tokens(text, F.col("sep")), F.col("line_no")).alias("n_fields"))
        .select("file_name", F.col("n_fields").cast("int"))
    )


def width_mismatch_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose probed width differs from the number of bound columns."""
    bound = files.select("file_name", F.size("columns").alias("n_bound"))
    probed = probe_field_count(lines, files)
    return (
        probed.join(bound, "file_name")
        .where(F.col("n_fields") != F.col("n_bound"))
        .select("file_name", "n_fields", "n_bound")
    )


def reader_disagreements(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines that the delimited and the collapsing reader split differently.

    ``n_delimited`` and ``n_collapsed`` are field counts, 0 where a reader
    skips the line.  Only disagreeing lines are deduplicated, after the
    filter.
    """
    joined = attach_files(lines, files.select("file_name", "sep"))
    text = strip_final_cr(F.col("line"))
    sep = F.col("sep")
    d = F.when(kept(text, sep, F.lit(False)), split_fields(text, sep, F.lit(False)))
    c = F.when(kept(text, sep, F.lit(True)), split_fields(text, sep, F.lit(True)))
    differs = ~F.coalesce(d == c, F.lit(False)) & (d.isNotNull() | c.isNotNull())
    return (
        joined.where(differs)
        .select(
            "file_name",
            "line_no",
            F.when(d.isNull(), 0).otherwise(F.size(d)).cast("int").alias("n_delimited"),
            F.when(c.isNull(), 0).otherwise(F.size(c)).cast("int").alias("n_collapsed"),
        )
        .distinct()
    )
