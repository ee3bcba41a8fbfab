"""Line splitting by the two readers, and the width probe."""

import pytest

from keyline.operators import scan

LINES = "file_name string, line_no bigint, line string"
FILES = "file_name string, sep string, reader string"


def _scan(spark, lines, sep=",", reader="NIO"):
    l = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], LINES)
    f = spark.createDataFrame([("f", sep, reader)], FILES)
    rows = scan.records(l, f).orderBy("line_no").collect()
    return {r.line_no: r.fields for r in rows}


CASES = [
    ("a,b,c", ["a", "b", "c"], ["a", "b", "c"]),
    ("a,,c", ["a", "", "c"], ["a", "c"]),
    (",a,,b,c", ["", "a", "", "b", "c"], ["a", "b", "c"]),
    ('"a,b",c', ['"a', 'b"', "c"], ['"a', 'b"', "c"]),
    ("a,b,c,", ["a", "b", "c"], ["a", "b", "c"]),
    ("a,b", ["a", "b"], ["a", "b"]),
    ("a,b,c,d", ["a", "b", "c", "d"], ["a", "b", "c", "d"]),
    ("a,b,c\r", ["a", "b", "c"], ["a", "b", "c"]),
    ("", None, None),
    ("  \t", None, ["  \t"]),
    (",,,", [], None),
    ("x" * 300 + ",b,c", ["x" * 300, "b", "c"], ["x" * 300, "b", "c"]),
    ("a,b,c\r\r", ["a", "b", "c\r"], ["a", "b", "c\r"]),
]


@pytest.mark.parametrize("line,delimited,collapsed", CASES)
def test_readers(spark, line, delimited, collapsed):
    assert _scan(spark, [line]).get(1) == delimited
    assert _scan(spark, [line], reader="MappedFile").get(1) == collapsed


@pytest.mark.parametrize("sep", ["\t", " ", "|", ".", "*", "\\", ";", "+"])
def test_separator_is_literal(spark, sep):
    line = sep.join(["a", "b", "", "c"])
    assert _scan(spark, [line], sep=sep)[1] == ["a", "b", "", "c"]
    assert _scan(spark, [line], sep=sep, reader="MappedFile")[1] == ["a", "b", "c"]


def test_space_aligned(spark):
    line = "   0.01    98795428587      0.0553865  \r"
    assert _scan(spark, [line], sep=" ", reader="MappedFile")[1] == ["0.01", "98795428587", "0.0553865"]


def test_probe_uses_first_kept_line(spark):
    l = spark.createDataFrame(
        [("f", 3, "a,b,c,d"), ("f", 1, "   "), ("f", 2, "x,,y,"), ("g", 1, "")], LINES
    )
    f = spark.createDataFrame([("f", ",", "NIO"), ("g", ",", "NIO")], FILES)
    rows = scan.probe_field_count(l, f).collect()
    assert {r.file_name: r.n_fields for r in rows} == {"f": 2}


def test_reader_disagreements(spark):
    l = spark.createDataFrame([("f", 1, "a,b"), ("f", 2, "a,,b"), ("f", 3, " "), ("f", 3, " ")], LINES)
    f = spark.createDataFrame([("f", ",", None)], FILES)
    rows = scan.reader_disagreements(l, f).orderBy("line_no").collect()
    assert [(r.line_no, r.n_delimited, r.n_collapsed) for r in rows] == [(2, 3, 2), (3, 0, 1)]
