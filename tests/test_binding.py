"""Binding checks of file notices against a target spec."""

import datetime as dt

from keyline.operators.binding import binding_check
from keyline.spec import target_specs

CATALOG = "target string, position int, column_name string, data_type string, key_role string, key_position int"
MANIFEST = "file_name string, target string, mode string, columns array<string>, sep string, reader string, landed_at timestamp_ntz"

CAT = [
    ("t.p", 0, "id", "bigint", "partition", 0),
    ("t.p", 1, "ts", "double", "clustering", 0),
    ("t.p", 2, "seq", "int", "clustering", 1),
    ("t.p", 3, "note", "text", None, None),
    ("t.p", 4, "at", "timestamp", None, None),
    ("t.p", 4, "at", "timestamp", None, None),
]

T0 = dt.datetime(2026, 3, 2)


def check(spark, notices):
    specs = target_specs(spark.createDataFrame(CAT, CATALOG))
    m = spark.createDataFrame([(f"f{i:02d}", *n, T0) for i, n in enumerate(notices)], MANIFEST)
    return [r.reason for r in binding_check(m, specs).orderBy("file_name").collect()]


def test_rules_in_order(spark):
    notices = [
        ("t.p", "insert", ["id", "ts", "seq"], ",", None),
        ("t.x", "insert", ["id"], ",", None),
        ("t.p", "insert", ["id", "ts", "seq"], ",,", None),
        ("t.p", "insert", ["id", "ts", "seq"], ",", "Other"),
        ("t.p", "insert", [], ",", "NIO"),
        ("t.p", "insert", ["id", "ts", "Seq"], ",", "NIO"),
        ("t.p", "insert", ["id", "ts", "ts"], ",", "NIO"),
        ("t.p", "insert", ["id", "ts", "seq", "at"], ",", "NIO"),
        ("t.p", "update", ["id", "ts", "note"], ",", "MappedFile"),
        ("t.p", "delete", ["id"], ",", None),
        ("t.p", "delete", ["id", "ts"], ",", None),
        ("t.p", "delete", ["id", "seq"], ",", None),
        ("t.p", "delete", ["ts", "id"], ",", None),
        ("t.p", "upsert", ["id", "ts", "seq"], ",", None),
    ]
    assert check(spark, notices) == [
        None,
        "unknown_target",
        "bad_sep",
        "unknown_reader",
        "no_columns",
        "unknown_column",
        "repeated_column",
        "unsupported_type",
        "missing_key",
        None,
        None,
        "bad_delete_key",
        "bad_delete_key",
        "unknown_mode",
    ]


def test_specs(spark):
    s = target_specs(spark.createDataFrame(CAT, CATALOG)).collect()[0]
    assert s.columns == ["id", "ts", "seq", "note", "at"]
    assert s.partition_key == ["id"] and s.clustering_key == ["ts", "seq"]
    assert s.loadable == ["id", "ts", "seq", "note"]
