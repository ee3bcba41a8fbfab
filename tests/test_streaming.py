"""Continuous loads: arrival order, late files, repeats and a restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from keyline.plans.context import TargetLoad
from keyline.plans.offline import bulk_convert
from keyline.session import scratch_path
from keyline.sources.landing import Landing

CATALOG = "target string, position int, column_name string, data_type string, key_role string, key_position int"
FILES = "file_name string, target string, mode string, columns array<string>, sep string, reader string, landed_at timestamp_ntz"

# Made-up trajectory files for the test.  "b.csv" lands before "a.csv" but
# sorts after it, and "c.dat" sorts after both, so for key (1, 0.5) the line
# of "c.dat" wins whatever the arrival order; line 2 of "a.csv" is stored
# twice; "c.dat" is space-aligned.
LINES = {
    "b.csv": [(1, "1,0.5,7"), (2, "2,0.5,8"), (3, "3,x,9")],
    "a.csv": [(1, "1,0.5,1"), (2, "4,0.25,2"), (2, "4,0.25,2"), (3, "5,0.5")],
    "c.dat": [(1, "  1   0.5    3"), (2, "   6   1.0   4  \r"), (3, "   ")],
    "d.csv": [(1, "2,0.5,5"), (2, "")],
}
NOTICES = [
    ("b.csv", ["part_id", "time", "family"], ",", None, dt.datetime(2026, 3, 2, 1)),
    ("a.csv", ["part_id", "time", "family"], ",", "NIO", dt.datetime(2026, 3, 2, 2)),
    ("c.dat", ["part_id", "time", "family"], " ", "MappedFile", dt.datetime(2026, 3, 2, 3)),
    ("d.csv", ["part_id", "time", "family"], ",", None, dt.datetime(2026, 3, 2, 4)),
]


def _local(path):
    return path.removeprefix("file:")


@pytest.fixture()
def land(spark):
    catalog = spark.createDataFrame(
        [
            ("sim.particle", 0, "part_id", "bigint", "partition", 0),
            ("sim.particle", 1, "time", "double", "clustering", 0),
            ("sim.particle", 2, "family", "int", None, None),
        ],
        CATALOG,
    )
    files = spark.createDataFrame(
        [(n, "sim.particle", "insert", cols, sep, reader, t) for n, cols, sep, reader, t in NOTICES], FILES
    )
    lines = spark.createDataFrame(
        [(n, no, line) for n, rows in LINES.items() for no, line in rows], "file_name string, line_no bigint, line string"
    )
    return Landing(lines=lines, files=files, catalog=catalog)


def _deliver(folder, names, start):
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(names):
        rows = LINES[name]
        table = pa.table(
            {
                "file_name": pa.array([name] * len(rows), pa.string()),
                "line_no": pa.array([r[0] for r in rows], pa.int64()),
                "line": pa.array([r[1] for r in rows], pa.string()),
            }
        )
        path = f"{folder}/arrival-{start + i:03d}.parquet"
        pq.write_table(table, path)
        t = 1_700_000_000 + start + i
        os.utime(path, (t, t))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_second_load_keeps_each_partition_key_in_one_file(spark, land):
    t = TargetLoad(land, "sim.particle", ("insert",))
    root = scratch_path(spark, "tables")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            table = bulk_convert(land.lines, t.passing, t.spec, t.names, root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = table.read().groupBy("part_id").agg(F.count_distinct("_metadata.file_path").alias("n"))
    assert {r["n"] for r in files.collect()} == {1}


def test_no_passing_file_gives_an_empty_table(spark, land):
    none = Landing(lines=land.lines, files=land.files.where("false"), catalog=land.catalog)
    t = TargetLoad(none, "sim.particle", ("insert",))
    table = bulk_convert(none.lines, t.passing, t.spec, t.names, scratch_path(spark, "tables")).read()
    assert table.columns == ["part_id", "time", "family"] and not table.collect()
