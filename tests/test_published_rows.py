"""Published text is numbered where it is read, and what is loaded from it is compared row by row."""

from keyline.plans.publish import differing_rows
from keyline.session import scratch_path
from keyline.sources.textfiles import read_lines
from keyline.spec import TableSpec

SPEC = TableSpec.of("sim.particle", "part_id bigint, time double, block string", ["part_id"], ["time"])
TABLE = "part_id long, time double, block string"


def test_lines_are_numbered_without_a_shuffle_of_the_text(spark):
    folder = scratch_path(spark, "text")
    spark.range(40).selectExpr("cast(id as string)").write.text(folder)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the text were large
    try:
        lines = read_lines(spark, folder)
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert lines.count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rows_that_differ_from_the_landed_ones(spark):
    lines = [(1, 0.0, "a", "f", 1), (1, -0.0, "b", "f", 2), (1, -0.0, "b", "f", 2), (2, 1.0, None, "f", 3), (3, float("nan"), "c", "g", 1)]
    landed = spark.createDataFrame(lines, TABLE + ", file_name string, line_no long")
    rows = [(1, 0.0, "b"), (2, 1.0, None), (3, float("nan"), "c")]
    same, lost, doubled, other = (
        spark.createDataFrame(r, TABLE) for r in (rows, rows[1:], [*rows, rows[1]], [*rows[:2], (3, float("nan"), None)])
    )
    assert differing_rows(landed, [same, same], SPEC).count() == 0
    assert [r.part_id for r in differing_rows(landed, [same, lost], SPEC).collect()] == [1]
    assert [r.part_id for r in differing_rows(landed, [doubled, same], SPEC).collect()] == [2]
    assert [r.part_id for r in differing_rows(landed, [same, other], SPEC).collect()] == [3, 3]
