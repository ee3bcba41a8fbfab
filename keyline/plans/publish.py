"""Publishing landed files again as clean text that any reader of the format accepts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.operators.convert import TOKEN_PREFIX
from keyline.operators.keyed import ORDER
from keyline.operators.sinks import ParquetBatchStore, conform
from keyline.plans.context import PARTICLE, TargetLoad, landing
from keyline.plans.files import convert_listed, send_listed
from keyline.session import scratch_path
from keyline.sources.textfiles import name_below, read_lines, write_texts
from keyline.spec import TableSpec

#: What surrounds a field without being part of it.
_BLANKS = "".join(map(chr, range(33)))


def clean_line(names: Sequence[str], sep: str = ",") -> Column:
    """The text of a typed record's fields in the order of ``names``, without blanks around them.

    A record that doesn't bind every name has no such line and ends the job.
    """
    unbound = F.raise_error(F.concat(F.lit("not all columns are bound in "), "file_name"))
    return F.concat_ws(sep, *[F.coalesce(F.btrim(TOKEN_PREFIX + n, F.lit(_BLANKS)), unbound) for n in names])


def differing_rows(lines: DataFrame, loaded: Sequence[DataFrame], spec: TableSpec) -> DataFrame:
    """Rows that aren't exactly once in each of the ``loaded`` tables and in what valid ``lines`` give.

    ``_n_0`` counts a row among the last lines per key, ``_n_1`` and so on in the tables.  NaN equals
    NaN, ``0.0`` equals ``-0.0``, and null equals only null.  All rows are dealt out once, by partition key.
    """
    rows = lines.withColumn("_source", F.lit(0))
    for i, table in enumerate(loaded, 1):
        rows = rows.unionByName(table.withColumn("_source", F.lit(i)), allowMissingColumns=True)
    order = Window.partitionBy("_source", *spec.primary_key).orderBy(*ORDER)
    last = rows.repartition(*spec.partition_key).withColumn("_last", F.lead(F.lit(1)).over(order).isNull())
    counts = [F.count_if(F.col("_source") == i).alias(f"_n_{i}") for i in range(len(loaded) + 1)]
    found = last.where("_last or _source > 0").groupBy(*spec.columns).agg(*counts)
    return found.where(" or ".join(f"_n_{i} != 1" for i in range(len(loaded) + 1)))


def publish_clean_dumps(spark: SparkSession, folder: str, root: str | None = None, writers: int = 8) -> DataFrame:
    """Write the valid lines of all trajectory inserts as text files of one format; return their lines.

    The files go to ``<root>/text`` under their old names.  To prove them, both a table and a
    keyed store (through ``writers`` parallel writers) are loaded from them, where the first
    invalid line would stop the load, and compared with what the landed files give.
    """
    t = TargetLoad(landing(spark, folder), PARTICLE, ("insert",))
    root = root or scratch_path(spark, "published")
    text = f"{root}/text"
    records = t.valid().select("file_name", "line_no", clean_line(t.names).alias("line"))
    files = write_texts(records, text).select(
        "file_name", F.array(*map(F.lit, t.names)).alias("columns"), F.lit(",").alias("sep"), F.lit("NIO").alias("reader")
    )
    table = convert_listed(spark, text, files, t.spec, root, on_error="fail")
    store = ParquetBatchStore(f"{root}/store")
    send_listed(spark, text, files, t.spec, store, on_error="fail", parallelism=writers)
    loaded = [table.read(), conform(store.read(spark, t.spec.schema), t.spec)]
    if wrong := differing_rows(t.valid().select("file_name", "line_no", *t.names), loaded, t.spec).head():
        raise RuntimeError(f"the published files don't give the landed rows: {wrong}")
    return read_lines(spark, text).withColumn("file_name", name_below(spark, text))
