"""Rows are aggregated behind the shuffle, where tasks stay the same size however large the stored files are."""

import datetime as dt
import re

import pytest

from keyline.plans import incremental
from keyline.plans.context import TargetLoad
from keyline.sources import merge_log
from keyline.sources.landing import LINES_SCHEMA, Landing


@pytest.mark.parametrize(
    ("job", "dealt_by"),
    [ (incremental.merge_on_read_table, "_slot")],
)
def test_nothing_is_aggregated_while_files_are_scanned(spark, folders, job, dealt_by):
    plan = job(spark, folders["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    start = plan.index(f"Exchange hashpartitioning({dealt_by}")
    assert "Aggregate" not in plan[start : plan.index("Scan", start)]


def test_a_log_is_resolved_in_more_tasks_when_it_has_more_entries(spark, folders, monkeypatch):
    monkeypatch.setattr(merge_log, "ENTRIES_PER_TASK", 10)
    plan = incremental.merge_on_read_table(spark, folders["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    tasks = int(re.search(r"Exchange hashpartitioning\(_slot#\d+, (\d+)\)", plan)[1])
    stored = spark.read.parquet(f"{folders['sf0.001']}/particle_table.parquet").count()
    assert tasks >= stored / 10 > 8


def test_a_replay_keeps_one_place_for_columns_that_are_bound_together(spark):
    key, at = ["id", "time"], dt.datetime(2026, 3, 2)
    roles = {"id": ("bigint", "partition", 0), "time": ("double", "clustering", 0)}
    declared = [("s.t", i, c, *roles.get(c, ("int", None, None))) for i, c in enumerate([*key, *"abcd"])]
    catalog = spark.createDataFrame(declared, "target string, position int, column_name string, data_type string, key_role string, key_position int")
    # Lines made up for this test: b and c are always bound together, a and d each with other columns.
    notices = [("f1", "insert", [*key, *"dcba"], at), ("f2", "update", [*key, *"bc"], at), ("f3", "update", [*key, *"cba"], at)]
    files = spark.createDataFrame(
        [(f, "s.t", mode, c, ",", None, t) for f, mode, c, t in notices],
        "file_name string, target string, mode string, columns array<string>, sep string, reader string, landed_at timestamp_ntz",
    )
    lines = spark.createDataFrame([("f1", 1, "1,0.5,4,3,2,1"), ("f1", 2, "2,0.5,4,3,2,1"), ("f2", 1, "1,0.5,20,30"), ("f3", 1, "2,0.5,33,22,11")], LINES_SCHEMA)
    load = TargetLoad(Landing(lines, files, catalog), "s.t", incremental.ALL_MODES)
    rows = incremental.replay(spark.createDataFrame([], load.spec.schema), load)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 0.5, 1, 20, 30, 4), (2, 0.5, 11, 22, 33, 4)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert len(set(re.findall(r"AS (_w_?\w)#", plan))) == 3
