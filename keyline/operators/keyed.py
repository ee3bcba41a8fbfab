"""Resolving rows by primary key: upsert, column merge and delete.

A write to a keyed table is an upsert: the table holds one row per primary
key.  When several lines carry the same key, the last one wins, ordered by
file name (byte order) and line number, and all its values are taken
together.  Float keys follow Spark's grouping semantics: ``0.0`` and
``-0.0`` are one key and NaN equals NaN.

All resolution is a window over the primary key.  The winner is found with
``lead(...) IS NULL`` over an ascending order rather than a rank filter, so
Spark does not add a map-side sort for a group limit: duplicate keys are
rare, and a second full sort before the shuffle would buy nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ORDER = ("file_name", "line_no")


def _ascending(key: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """One row per key: the row last in ``order`` (copies of it collapse)."""
    w = _ascending(key, order)
    return df.withColumn("_last", F.lead(F.lit(1)).over(w).isNull()).where("_last").drop("_last")


def upsert_by_key(
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Last row per key with its provenance and the number of distinct lines.

    Returns the key, ``values``, ``src_file``, ``src_line`` and ``n_lines``
    (distinct ``order`` tuples with that key, so a line stored twice counts
    once).  The dense rank of the winner in ascending order is exactly that
    count, so one window pass over one shuffle gives all of it.
    """
    w = _ascending(key, order)
    ranked = df.withColumn("_last", F.lead(F.lit(1)).over(w).isNull()).withColumn(
        "_n", F.dense_rank().over(w)
    )
    return ranked.where("_last").select(
        *key,
        *values,
        F.col(order[0]).alias("src_file"),
        F.col(order[1]).alias("src_line"),
        F.col("_n").cast("long").alias("n_lines"),
    )


def merge_columns(
    target: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    bound: Sequence[str],
    columns: Sequence[str],
    presence: dict[str, Column] | None = None,
) -> DataFrame:
    """Apply keyed ``rows`` to ``target`` (an ``INSERT``/``UPDATE`` of ``bound``).

    Bound columns of matched keys are overwritten, unbound ones keep their
    values, new keys get null in unbound columns and untouched keys stay as
    they are.  ``rows`` must hold one row per key.  ``presence`` optionally
    maps a column to a boolean column of ``rows`` saying whether that row
    binds it (for rows whose bindings differ); by default every bound column
    is present.  The decision uses a presence flag, never ``coalesce``, so a
    value bound to null stays null.
    """
    presence = presence or {}
    new = rows.select(
        *[F.col(k).alias(f"_new_{k}") for k in key],
        *[F.col(c).alias(f"_new_{c}") for c in bound if c not in key],
        *[presence[c].alias(f"_has_{c}") for c in bound if c in presence],
        F.lit(True).alias("_matched"),
    )
    old = target.select(*columns).withColumn("_old", F.lit(True))
    cond = [old[k] == new[f"_new_{k}"] for k in key]
    joined = old.join(new, cond, "full_outer")
    out = []
    for c in columns:
        if c in key:
            out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        elif c in bound:
            has = F.col("_matched").isNotNull()
            if c in presence:
                has = has & F.col(f"_has_{c}")
            out.append(F.when(has, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_by_key(target: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose ``key`` (a full key or a key prefix) is not in ``keys``.

    Repeated delete keys act once, and keys matching no row are ignored.
    """
    ks = keys.select(*key).dropna().distinct()
    return target.join(ks, list(key), "left_anti").select(*target.columns)
