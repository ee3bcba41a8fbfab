"""Fields that fail conversion are found without splitting or converting a line again."""

from keyline.operators.convert import bad_tokens, typed_records
from keyline.spec import TableSpec


def test_lines_are_split_once(spark):
    spec = TableSpec.of("sim.point", "id bigint, x double, y double", ["id"], [])
    lines = spark.createDataFrame([("a", 1, "1,2,3"), ("a", 2, "1,b,c"), ("a", 3, "1,b")], "file_name string, line_no bigint, line string")
    files = spark.sql("SELECT 'a' AS file_name, ',' AS sep, 'NIO' AS reader, array('id', 'x', 'y') AS columns")
    typed = typed_records(lines, files, spec)
    bad = bad_tokens(typed, spec.columns)
    assert sorted(map(tuple, bad.collect())) == [("a", 2, "x", "b"), ("a", 2, "y", "c")]
    splits = [df._jdf.queryExecution().optimizedPlan().toString().count("split(") for df in (bad, typed)]
    assert splits[0] == splits[1]
