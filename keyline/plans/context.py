"""Shared building blocks of the landing-zone jobs.

A :class:`TargetLoad` selects the landed files of one target (and modes),
checks their bindings and exposes their records typed against the target's
spec.  Everything is lazy: the jobs compose these frames and Spark plans
each of them as a whole.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.binding import checked_manifest
from keyline.operators.convert import parse_once, typed_records
from keyline.sources.landing import Landing
from keyline.spec import TableSpec, load_spec, target_specs

PARTICLE = "sim.particle"
PARTICLE_INFO = "sim.particle_info"
FILE_COLUMNS = ["file_name", "target", "mode", "columns", "sep", "reader", "landed_at"]


def landing(spark: SparkSession, folder: str) -> Landing:
    return Landing.read(spark, folder)


def checked_files(land: Landing) -> DataFrame:
    """Every distinct landed file with its binding verdict (``ok``, ``reason``).

    The result is file-level (one row per landed file) and is read by every
    planning step of a job (spec columns, bound names, joins with the
    lines), so it is cached for as long as the landing zone object lives.
    When that object is released the cache is dropped; frames built on it
    stay valid and recompute the manifest if they run later.
    """
    cached = getattr(land, "_checked", None)
    if cached is None:
        cached = checked_manifest(land.manifest(), target_specs(land.catalog)).cache()
        cached.count()  # fills the cache, so that the planner knows its size in every join
        land._checked = cached
        weakref.finalize(land, cached.unpersist)
    return cached


def bound_names(files: DataFrame, spec: TableSpec) -> list[str]:
    """Declared columns of ``spec`` bound by at least one of ``files``, in declared order.

    Only distinct column names reach the driver (at most the spec's size).
    """
    names = {
        r[0]
        for r in files.select(F.explode("columns").alias("c"))
        .where(F.col("c").isin(spec.columns))
        .distinct()
        .collect()
    }
    return [c for c in spec.columns if c in names]


class TargetLoad:
    """Landed files of one target and modes, with their typed records."""

    def __init__(
        self,
        land: Landing,
        target: str,
        modes: Sequence[str] = ("insert",),
        reader: str | None = None,
        files: DataFrame | None = None,
    ):
        self.land = land
        self.target = target
        self.modes = tuple(modes)
        self.reader = reader
        self._files = files
        self._parsed: DataFrame | None = None

    @cached_property
    def spec(self) -> TableSpec:
        return load_spec(self.land.catalog, self.target)

    @cached_property
    def files(self) -> DataFrame:
        """Listed files of the target and modes, with ``ok``/``reason``."""
        base = self._files if self._files is not None else checked_files(self.land)
        return base.where((F.col("target") == self.target) & F.col("mode").isin(*self.modes))

    @cached_property
    def passing(self) -> DataFrame:
        return self.files.where("ok").select(*FILE_COLUMNS)

    @cached_property
    def names(self) -> list[str]:
        """Declared columns bound by at least one passing file; all of them where no file passes."""
        return bound_names(self.passing, self.spec) or list(self.spec.columns)

    @cached_property
    def key_names(self) -> list[str]:
        return [k for k in self.spec.primary_key if k in self.names]

    def parse_once(self) -> TargetLoad:
        """This load with its records read from files of their own from now on, instead of from the lines."""
        self._parsed = parse_once(self.typed(), self.names)
        return self

    def typed(self, lines: DataFrame | None = None) -> DataFrame:
        """Kept records of the passing files, typed, with their verdict."""
        if lines is None and self._parsed is not None:
            return self._parsed
        return typed_records(
            self.land.lines if lines is None else lines,
            self.passing,
            self.spec,
            self.names,
            reader=self.reader,
        )

    def valid(self, lines: DataFrame | None = None) -> DataFrame:
        return self.typed(lines).where("valid")
