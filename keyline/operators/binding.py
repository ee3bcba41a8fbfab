"""Checking each landed file's binding against its target spec.

A file binds its fields to target columns by name, in field order.  Before
any of its lines is read, the binding is checked against the target's spec;
a refused file is never loaded.  The check is a join of the manifest with
the spec table, one row per file, evaluated with array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


READERS = ("NIO", "MappedFile")
MODES = ("insert", "update", "delete")

#: Rules in the order they are checked; the first failing one is the reason.
RULES = (
    "unknown_target",
    "bad_sep",
    "unknown_reader",
    "no_columns",
    "unknown_column",
    "repeated_column",
    "unsupported_type",
    "missing_key",
    "bad_delete_key",
    "unknown_mode",
)


def _failures() -> list[tuple[str, Column]]:
    cols = F.col("columns")
    n = F.size(cols)
    pk = F.col("partition_key")
    ck = F.col("clustering_key")
    mode = F.col("mode")
    delete_prefix = F.concat(pk, F.slice(ck, 1, F.greatest(n - F.size(pk), F.lit(0))))
    return [
        ("unknown_target", F.col("spec_columns").isNull()),
        ("bad_sep", F.coalesce(F.length("sep") != 1, F.lit(True))),
        ("unknown_reader", F.col("reader").isNotNull() & ~F.col("reader").isin(*READERS)),
        ("no_columns", n == 0),
        ("unknown_column", F.exists(cols, lambda c: ~F.array_contains(F.col("spec_columns"), c))),
        ("repeated_column", F.size(F.array_distinct(cols)) != n),
        ("unsupported_type", F.exists(cols, lambda c: ~F.array_contains(F.col("loadable"), c))),
        (
            "missing_key",
            mode.isin("insert", "update") & (F.size(F.array_except(F.concat(pk, ck), cols)) > 0),
        ),
        (
            "bad_delete_key",
            (mode == "delete")
            & (
                (n < F.size(pk))
                | (n > F.size(pk) + F.size(ck))
                | (cols != delete_prefix)
            ),
        ),
        ("unknown_mode", ~mode.isin(*MODES)),
    ]


def checked_manifest(manifest: DataFrame, specs: DataFrame) -> DataFrame:
    """The manifest with the target spec attached and ``ok``/``reason`` added.

    ``specs`` is the output of :func:`keyline.spec.target_specs`.  Besides the
    manifest columns the result carries ``spec_columns``, ``types``,
    ``partition_key``, ``clustering_key`` and ``loadable`` of the target.
    """
    spec_side = specs.select(
        "target",
        F.col("columns").alias("spec_columns"),
        "types",
        "partition_key",
        "clustering_key",
        "loadable",
    )
    joined = manifest.join(spec_side, "target", "left")
    reason = F.lit(None).cast("string")
    for name, failed in reversed(_failures()):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return joined.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def binding_check(manifest: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per landed file: ``file_name, target, mode, ok, reason``."""
    return checked_manifest(manifest, specs).select("file_name", "target", "mode", "ok", "reason")
