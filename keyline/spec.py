"""Target table specifications.

A :class:`TableSpec` is the loader's description of a keyed target table:
its declared columns and types in order, its partition key and its
clustering key.  The primary key is the two key lists concatenated.

Specs come either from the catalog table (one row per declared column, see
:func:`target_specs`) or straight from a Spark schema for ad-hoc loads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.functions.grammar import LOADABLE_CATALOG_TYPES, spark_type

#: Largest catalog a spec may be built from; a target table has columns in
#: the tens, so anything beyond this is a malformed catalog.
MAX_SPEC_COLUMNS = 10_000


#: Column types accepted in a ``"name type, ..."`` schema string.
SIMPLE_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def schema_of(columns: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for part in columns.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name.strip("`"), SIMPLE_TYPES[dtype.lower()], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """Declared layout of a keyed table."""

    name: str  # "keyspace.table"
    schema: T.StructType
    partition_key: tuple[str, ...]
    clustering_key: tuple[str, ...] = ()
    loadable: tuple[str, ...] = field(default=())

    @property
    def keyspace(self) -> str:
        return self.name.split(".", 1)[0]

    @property
    def table(self) -> str:
        return self.name.split(".", 1)[1]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def primary_key(self) -> list[str]:
        return list(self.partition_key) + list(self.clustering_key)

    def dtype(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    @classmethod
    def of(
        cls,
        name: str,
        schema: T.StructType | str,
        partition_key: list[str] | tuple[str, ...],
        clustering_key: list[str] | tuple[str, ...] = (),
    ) -> "TableSpec":
        """A spec from a Spark schema (a ``StructType`` or DDL string)."""
        if isinstance(schema, str):
            schema = schema_of(schema)
        if "." not in name:
            raise ValueError(f"target {name!r} must be qualified as keyspace.table")
        for k in list(partition_key) + list(clustering_key):
            if k not in schema.names:
                raise ValueError(f"key column {k!r} is not declared in {name}")
        if not partition_key:
            raise ValueError("a table needs a partition key")
        return cls(name, schema, tuple(partition_key), tuple(clustering_key), tuple(schema.names))


def target_specs(target_columns: DataFrame) -> DataFrame:
    """One row per target of the catalog table, as the loader's table spec.

    Columns: ``target``, ``columns`` and ``types`` (in declared position
    order), ``partition_key`` and ``clustering_key`` (in key position order)
    and ``loadable`` (declared columns of a bindable type, in position
    order).  Repeated catalog rows count once.
    """
    rows = target_columns.select(
        "target", "position", "column_name", "data_type", "key_role", "key_position"
    ).dropDuplicates()
    entry = F.struct("position", "column_name", "data_type", "key_role", "key_position")
    grouped = rows.groupBy("target").agg(F.array_sort(F.collect_list(entry)).alias("cols"))

    def key_list(role: str):
        chosen = F.filter("cols", lambda c: c["key_role"] == role)
        ordered = F.array_sort(
            F.transform(chosen, lambda c: F.struct(c["key_position"].alias("k"), c["column_name"].alias("n")))
        )
        return F.transform(ordered, lambda c: c["n"])

    loadable = F.array(*[F.lit(t) for t in LOADABLE_CATALOG_TYPES])
    return grouped.select(
        "target",
        F.transform("cols", lambda c: c["column_name"]).alias("columns"),
        F.transform("cols", lambda c: c["data_type"]).alias("types"),
        key_list("partition").alias("partition_key"),
        key_list("clustering").alias("clustering_key"),
        F.transform(
            F.filter("cols", lambda c: F.array_contains(loadable, c["data_type"])),
            lambda c: c["column_name"],
        ).alias("loadable"),
    )


def load_spec(target_columns: DataFrame, target: str) -> TableSpec:
    """Build the :class:`TableSpec` of one target from the catalog table.

    Only that target's catalog rows (its declared columns) reach the driver,
    which needs them to plan typed projections.
    """
    rows = (
        target_columns.where(F.col("target") == target)
        .select("position", "column_name", "data_type", "key_role", "key_position")
        .dropDuplicates()
        .limit(MAX_SPEC_COLUMNS + 1)
        .collect()
    )
    if not rows:
        raise KeyError(f"target {target!r} is not in the catalog")
    if len(rows) > MAX_SPEC_COLUMNS:
        raise ValueError(f"target {target!r} declares more than {MAX_SPEC_COLUMNS} columns")
    rows = sorted(rows, key=lambda r: r.position)
    schema = T.StructType([T.StructField(r.column_name, spark_type(r.data_type), True) for r in rows])
    part = [r.column_name for r in sorted(rows, key=lambda r: r.key_position or 0) if r.key_role == "partition"]
    clus = [r.column_name for r in sorted(rows, key=lambda r: r.key_position or 0) if r.key_role == "clustering"]
    loadable = tuple(r.column_name for r in rows if r.data_type in LOADABLE_CATALOG_TYPES)
    return TableSpec(target, schema, tuple(part), tuple(clus), loadable)
