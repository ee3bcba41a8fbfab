"""Binding fields to columns, converting them and validating records.

Each file binds field *i* to its *i*-th bound column, so files that bind the
same columns in different orders line up by name.  The position of every
target column in a file's binding is computed once per file (on the
file-level table) and applied per record with ``get``.  Conversion follows
the strict grammar of :mod:`keyline.functions.grammar`.

A record is rejected when its field count differs from its bound column
count (reason ``width``) or when a bound field does not convert (reason
``convert``, naming the first such column in binding order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.functions.grammar import conversion_failed, convert_token, convertible
from keyline.operators.scan import records
from keyline.session import materialize
from keyline.spec import TableSpec

TOKEN_PREFIX = "_tok_"
POS_PREFIX = "_pos_"


def bind_positions(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``_pos_<name>``: 0-based field index of each column, null if unbound."""
    out = files
    for name in names:
        p = F.array_position(F.col("columns"), F.lit(name))
        out = out.withColumn(POS_PREFIX + name, F.when(p > 0, (p - 1).cast("int")))
    return out


def bound_tokens(recs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add ``_tok_<name>`` text tokens for records of the right width."""
    # Always true, and nondeterministic: a filter on the width then can't repeat the split.
    width_ok = (F.size("fields") == F.size("columns")) & (F.spark_partition_id() >= 0)
    out = recs.withColumn("_width_ok", width_ok)
    for name in names:
        out = out.withColumn(
            TOKEN_PREFIX + name, F.when(F.col("_width_ok"), F.get(F.col("fields"), F.col(POS_PREFIX + name)))
        )
    return out


def typed_records(
    lines: DataFrame,
    files: DataFrame,
    spec: TableSpec,
    names: Sequence[str] | None = None,
    reader: str | None = None,
) -> DataFrame:
    """Every kept record of ``files`` with its tokens, typed values and verdict.

    ``files`` is file-level: ``file_name, sep, reader, columns`` plus any
    columns to carry.  ``names`` are the target columns to produce (default:
    every declared column).  Adds, per name, ``_tok_<name>`` (text) and
    ``<name>`` (typed, null when unbound or not converting), plus
    ``reason`` (``encoding`` for a line that is not UTF-8, ``width``,
    ``convert`` or null), ``column`` and ``valid``.
    """
    names = list(names or spec.columns)
    for name in names:
        if not convertible(spec.dtype(name)):
            raise TypeError(f"{spec.name}.{name} of type {spec.dtype(name).simpleString()} cannot be bound")
    recs = records(lines, bind_positions(files, names), reader=reader)
    recs = bound_tokens(recs, names)
    # The lambda keeps the conversions out of the stage's single generated method, which would
    # otherwise outgrow what the JVM compiles and be interpreted for every line.
    positions = F.transform(F.array(*[POS_PREFIX + n for n in names]), lambda position: position)
    converted = {n: convert_token(F.col(TOKEN_PREFIX + n), spec.dtype(n)) for n in names}
    recs = recs.withColumns(converted | {"_positions": positions})
    failed = [F.when(conversion_failed(F.col(TOKEN_PREFIX + n), F.col(n)), F.get("_positions", F.lit(i))) for i, n in enumerate(names)]
    first_bad = F.array_min(F.array(*failed))
    recs = recs.withColumn("_first_bad", first_bad)
    readable = F.is_valid_utf8("line")
    reason = (
        F.when(~readable, F.lit("encoding"))
        .when(~F.col("_width_ok"), F.lit("width"))
        .when(F.col("_first_bad").isNotNull(), F.lit("convert"))
    )
    column = F.when(
        readable & F.col("_width_ok") & F.col("_first_bad").isNotNull(),
        F.element_at(F.col("columns"), F.col("_first_bad") + 1),
    )
    # ``valid`` carries a nondeterministic term that is always true
    # (spark_partition_id() >= 0).  Catalyst never pushes a nondeterministic
    # predicate below the projection that computes it, so a filter on the
    # verdict runs on the computed column instead of inlining the split and
    # every conversion into the join condition a second time.
    return (
        recs.withColumn("reason", reason)
        .withColumn("column", column)
        .withColumn("valid", F.col("reason").isNull() & (F.spark_partition_id() >= 0))
    )


def bind_columns(
    typed: DataFrame, names: Sequence[str], constants: dict[str, object] | None = None
) -> DataFrame:
    """``file_name, line_no`` and the bound text of each column, for right-width records.

    ``constants`` adds literal columns, as literals in a statement would.
    """
    consts = [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return typed.where(F.col("_width_ok")).select(
        "file_name", "line_no", *[F.col(TOKEN_PREFIX + n).alias(n) for n in names], *consts
    )


def with_constants(typed: DataFrame, spec: TableSpec, constants: dict[str, object]) -> DataFrame:
    """Typed records with the same value in a declared column of every record."""
    if bound := set(constants) & set(typed.columns):
        raise ValueError(f"both bound and constant: {', '.join(sorted(bound))}")
    return typed.withColumns({c: F.lit(v).cast(spec.dtype(c)) for c, v in constants.items()})


def convert_types(typed: DataFrame, names: Sequence[str]) -> DataFrame:
    """``file_name, line_no`` and each column converted, for right-width records."""
    return typed.where(F.col("_width_ok")).select("file_name", "line_no", *names)


def validate_rows(typed: DataFrame) -> DataFrame:
    """Rejected records: ``file_name, line_no, line, reason, column``.

    Rejects are few, so they are deduplicated (a line stored twice is one
    line) after the filter, not before.
    """
    return (
        typed.where(~F.col("valid"))
        .select("file_name", "line_no", "line", "reason", "column")
        .distinct()
    )


def parse_once(typed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Typed records from files of their own, for jobs that need them more than once.

    Loading, counting and quarantine then share one pass over the text.  The line itself is
    kept for rejected records only.
    """
    carried = [c for c in typed.columns if c in ("mode", "columns", "landed_at") or c.startswith(POS_PREFIX)]
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    kept = typed.select("file_name", "line_no", line, "reason", "column", *carried, *names)
    return materialize(kept, "records").withColumn("valid", F.col("reason").isNull())


class LoadRejected(RuntimeError):
    """A fail-mode load found an invalid line; nothing was written."""


def fail_on_rejects(typed: DataFrame) -> None:
    """Raise :class:`LoadRejected` naming a bad line if any record is invalid.

    The check is a filtered scan that stops at the first reject (``limit``),
    run before anything is written.  On records of :func:`parse_once` it reads
    no more than the reasons.
    """
    bad = typed.where(~F.col("valid")).select("file_name", "line_no", "reason", "column").limit(1).collect()
    if bad:
        r = bad[0]
        raise LoadRejected(
            f"invalid line {r.file_name}:{r.line_no} ({r.reason}"
            + (f", column {r.column}" if r.column else "")
            + "); nothing was written"
        )


def split_valid(typed: DataFrame, on_error: str = "reject") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)`` of typed records.

    ``on_error="fail"`` checks every record first and raises
    :class:`LoadRejected` on the first invalid one; ``"reject"`` returns the
    rejects as a quarantine table.
    """
    if on_error == "fail":
        fail_on_rejects(typed)
    elif on_error != "reject":
        raise ValueError("on_error must be 'fail' or 'reject'")
    return typed.where("valid"), validate_rows(typed)


def bad_tokens(typed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every field of a right-width record that fails conversion.

    One row per failing field: ``file_name, line_no, column_name, token``,
    later fields of an already failing line included.  The verdict and the always-true
    term keep filters on the computed columns, as in :func:`typed_records`.
    """
    failing = F.array(
        *[
            F.when(
                conversion_failed(F.col(TOKEN_PREFIX + n), F.col(n)) & (F.spark_partition_id() >= 0),
                F.struct(F.lit(n).alias("column_name"), F.col(TOKEN_PREFIX + n).alias("token")),
            )
            for n in names
        ]
    )
    return (
        typed.where(~F.col("valid") & F.col("_width_ok") & F.col("_first_bad").isNotNull())
        .select("file_name", "line_no", F.filter(failing, lambda x: x.isNotNull()).alias("bad"))
        .select("file_name", "line_no", F.explode("bad").alias("bad"))
        .select("file_name", "line_no", "bad.column_name", "bad.token")
    )
