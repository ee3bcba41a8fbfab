"""Loads of delimited text files by their path, without a landing zone.

``columns`` names the column that each field of a line is bound to, in field
order; by default the declared columns without those in ``constants``.  Every
primary-key column must be bound or constant.

Files that differ in their columns, separator or reader are loaded together by
:func:`convert_listed` and :func:`send_listed`, from one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.sinks import WriterFactory
from keyline.plans.context import bound_names
from keyline.plans.offline import bulk_convert
from keyline.plans.online import COLLAPSING, OnlineLoad, load_delimited
from keyline.sources.tables import KeyedTable
from keyline.sources.textfiles import name_below, read_lines, text_files
from keyline.spec import TableSpec


def _bound(spec: TableSpec, columns: Sequence[str] | None, constants: dict[str, object] | None) -> list[str]:
    """The bound columns, checked against the declared ones and the primary key."""
    names = list(columns or (c for c in spec.columns if c not in (constants or {})))
    given = [*names, *(constants or {})]
    if unknown := [c for c in given if c not in spec.columns]:
        raise ValueError(f"{spec.name} has no column {', '.join(unknown)}")
    if len(set(given)) < len(given):
        raise ValueError("a column is bound twice")
    if missing := [c for c in spec.primary_key if c not in given]:
        raise ValueError(f"no value for key column {', '.join(missing)}")
    return names


def _notices(spark: SparkSession, path: str | list[str], names: list[str], sep: str, reader: str) -> DataFrame:
    return text_files(spark, path, sep, reader).withColumn("columns", F.array(*map(F.lit, names)))


def _names_lines(on_error: str, rejects_path: str | None) -> bool:
    """Whether a bulk load reports lines by their number; otherwise their order will do."""
    return on_error == "fail" or rejects_path is not None


def _listed(spark: SparkSession, folder: str, files: DataFrame, numbered: bool = True) -> DataFrame:
    """Lines of the text files below ``folder``, named as in ``files``; an error where one doesn't exist."""
    below = name_below(spark, folder)
    found = text_files(spark, folder).select(below.alias("file_name"))
    if missing := files.select("file_name").join(found, "file_name", "left_anti").head():
        raise FileNotFoundError(f"there is no {missing['file_name']} in {folder}")
    return read_lines(spark, folder, numbered=numbered).withColumn("file_name", below)


def convert_files(
    spark: SparkSession,
    path: str | list[str],
    spec: TableSpec,
    root: str,
    columns: Sequence[str] | None = None,
    sep: str = ",",
    reader: str = "NIO",
    constants: dict[str, object] | None = None,
    on_error: str = "reject",
    rejects_path: str | None = None,
) -> KeyedTable:
    """Load the text files at ``path`` into the keyed table under ``root``."""
    names = _bound(spec, columns, constants)
    files = _notices(spark, path, names, sep, reader)
    lines = read_lines(spark, path, numbered=_names_lines(on_error, rejects_path))
    return bulk_convert(
        lines, files, spec, names, root, on_error, rejects_path=rejects_path, constants=constants
    )


def send_files(
    spark: SparkSession,
    path: str | list[str],
    spec: TableSpec,
    open_writer: WriterFactory,
    columns: Sequence[str] | None = None,
    sep: str = ",",
    reader: str = COLLAPSING,
    constants: dict[str, object] | None = None,
    on_error: str = "reject",
    parallelism: int | None = None,
    batch_size: int = 1024,
) -> OnlineLoad:
    """Load the text files at ``path`` into a keyed store through ``parallelism`` writers."""
    names = _bound(spec, columns, constants)
    files = _notices(spark, path, names, sep, reader)
    return load_delimited(
        read_lines(spark, path), files, spec, names, open_writer, batch_size, reader,
        on_error=on_error, parallelism=parallelism, constants=constants,
    )


def convert_listed(
    spark: SparkSession,
    folder: str,
    files: DataFrame,
    spec: TableSpec,
    root: str,
    constants: dict[str, object | Column] | None = None,
    on_error: str = "reject",
    rejects_path: str | None = None,
) -> KeyedTable:
    """Load text files that each have their own columns, separator and reader.

    ``files`` has a row per file: ``file_name`` (its path below ``folder``), ``columns, sep,
    reader`` and any others.  ``constants`` are literals, or expressions over the columns of
    ``files`` where they differ by file.  A file that doesn't exist ends the load before
    anything is written; files that aren't listed are left alone.
    """
    lines = _listed(spark, folder, files, _names_lines(on_error, rejects_path))
    names = bound_names(files, spec)
    return bulk_convert(lines, files, spec, names, root, on_error, rejects_path=rejects_path, constants=constants)


def send_listed(
    spark: SparkSession,
    folder: str,
    files: DataFrame,
    spec: TableSpec,
    open_writer: WriterFactory,
    constants: dict[str, object | Column] | None = None,
    on_error: str = "reject",
    parallelism: int | None = None,
    batch_size: int = 1024,
) -> OnlineLoad:
    """Load the files of :func:`convert_listed` into a keyed store through ``parallelism`` writers.

    As in every online load, separator runs count as one.
    """
    return load_delimited(
        _listed(spark, folder, files), files, spec, bound_names(files, spec), open_writer, batch_size,
        on_error=on_error, parallelism=parallelism, constants=constants,
    )
