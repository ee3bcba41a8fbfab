"""The merge-on-read log on small made-up writes: order, repeats, deletes and compactions."""

import datetime as dt
import itertools

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keyline.session import scratch_path
from keyline.sources.merge_log import MergeLog
from keyline.spec import TableSpec

SPEC = TableSpec.of("sim.t", "id bigint, time double, note string, a int, b int", ["id"], ["time"])
STORED = [(1, 0.5, "old", 1, 1), (2, 0.5, "old", 2, 2), (2, 1.0, None, 3, 3), (4, 0.5, "old", 4, 4)]
SCHEMA = "file_name string, line_no long, mode string, columns array<string>, id long, time double, a int, b int, hour int"
ALL, KEY = ["id", "time", "a", "b"], ["id", "time"]
#: Files by hour of landing: inserts, an update of one column, deletes of a row and of a whole id.
FILES = [
    [("f", 1, "insert", ALL, 1, 0.5, 10, None, 1), ("f", 2, "insert", ALL, 3, 0.5, 30, 30, 1), ("f", 3, "insert", ALL, 3, 0.5, 31, 31, 1)],
    [("e", 1, "update", [*KEY, "b"], 3, 0.5, None, 32, 2), ("e", 2, "update", [*KEY, "b"], 5, 0.5, None, 50, 2)],
    [("d", 1, "delete", ["id"], 2, None, None, None, 3), ("d", 2, "delete", KEY, 4, 0.5, None, None, 3)],
    [("c", 1, "update", [*KEY, "a"], 2, 1.0, 20, None, 4)],
]
T = [None, *(dt.datetime(2026, 3, 2, hour) for hour in range(1, 5))]
WANT = [
    (1, 0.5, "old", 10, None, [None, T[1], T[1]]),
    (2, 1.0, None, 20, None, [None, T[4], None]),
    (3, 0.5, None, 31, 32, [None, T[1], T[2]]),
    (5, 0.5, None, None, 50, [None, None, T[2]]),
]


def append(spark, log, rows, change=None):
    written_at = F.make_timestamp_ntz(*map(F.lit, (2026, 3, 2)), F.col("hour"), F.lit(0), F.lit(0))
    log.append(spark.createDataFrame(rows, SCHEMA), written_at, change)


def content(log):
    return sorted(tuple(r) for r in log.read(write_times=True).collect())


@pytest.fixture()
def log(spark):
    log = MergeLog(spark, scratch_path(spark, "log"), SPEC)
    log.append_table(spark.createDataFrame(STORED, "id long, time double, note string, a int, b int"))
    return log


@pytest.mark.parametrize("order", list(itertools.permutations(range(4)))[::5])
def test_order_repeats_and_compactions_change_nothing(spark, log, order):
    for n, i in enumerate(order):
        append(spark, log, FILES[i])
        if n % 2:
            log.compact()
    append(spark, log, FILES[order[0]])
    assert content(log) == WANT


def test_a_load_writes_only_its_rows_and_a_named_one_once(spark, log):
    before = set(log.folders.live())
    append(spark, log, FILES[0], "batch 0")
    append(spark, log, FILES[0], "batch 0")
    (new,) = set(log.folders.live()) - before
    assert spark.read.parquet(new.path).count() == len(FILES[0]) and before < set(log.folders.live())


def test_readers_see_whole_loads_and_old_folders_until_the_purge(spark, log):
    append(spark, log, FILES[0])
    reading = log.read()
    half = log.folders.new_path("entries")  # a load that has not been noted yet
    spark.read.parquet(log.folders.live()[0].path).write.parquet(half)
    log.compact()
    assert reading.count() == 5 == log.read().count()
    dropped = {r["path"] for r in log.folders.changes().select(F.explode("removed").alias("path")).collect()}
    assert len(dropped) == 2
    log.folders.purge()
    assert log.read().count() == 5 and spark.read.parquet(half).count() > 0
    for path in dropped:
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            spark.read.parquet(path)


def test_an_empty_log(spark):
    log = MergeLog(spark, scratch_path(spark, "log"), SPEC)
    assert log.read().columns == list(SPEC.columns) and not log.read().collect()
