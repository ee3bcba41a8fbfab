"""Loads of text files by their path, with each of their options."""

import os

import pytest
from pyspark.sql import functions as F

from keyline.operators.convert import LoadRejected
from keyline.operators.sinks import ParquetBatchStore
from keyline.plans.files import convert_files, convert_listed, send_files
from keyline.session import scratch_path
from keyline.sources.textfiles import name_below, read_lines, scan_text, write_texts
from keyline.spec import TableSpec

SPEC = TableSpec.of("t.reading", "id int, run int, at double, note string", ["id"], ["run", "at"])


def _folder(spark, **texts):
    path = scratch_path(spark, "texts").removeprefix("file:")
    os.makedirs(path)
    for name, text in texts.items():
        with open(f"{path}/{name}.txt", "wb") as f:
            f.write(text)
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_convert_files(spark):
    # Made up for the test: an empty file, a Latin-1 byte, a short line and a word for a number.
    path = _folder(spark, a=b"0.5;1;x\n1.5;1;caf\xe9\n0.5;1;y\n", b=b"2.5;2\nsoon;3;z\n0.5;4;\xc3\xa9\n", empty=b"")
    root, rejects = scratch_path(spark, "tables"), scratch_path(spark, "rejects")
    options = {"columns": ["at", "id", "note"], "sep": ";", "constants": {"run": 7}}
    table = convert_files(spark, path, SPEC, root, rejects_path=rejects, **options)
    assert _rows(table.read()) == [(1, 7, 0.5, "y"), (4, 7, 0.5, "é")]
    found = spark.read.parquet(rejects).selectExpr("regexp_extract(file_name, '[^/]+$', 0)", "line_no", "reason", "column")
    assert _rows(found.na.fill("")) == [("a.txt", 2, "encoding", ""), ("b.txt", 1, "width", ""), ("b.txt", 2, "convert", "at")]
    other = scratch_path(spark, "tables")
    with pytest.raises(LoadRejected):
        convert_files(spark, path, SPEC, other, on_error="fail", **options)
    assert not os.path.exists(other.removeprefix("file:"))


def test_convert_only_an_empty_file(spark):
    table = convert_files(spark, _folder(spark, empty=b""), SPEC, scratch_path(spark, "tables"))
    assert table.read().columns == SPEC.columns and table.read().count() == 0


def test_send_files(spark):
    text = "".join(f"{i % 40}  {i}  0.5 n{i}\n" for i in range(200)).encode()
    path, store = _folder(spark, a=text), ParquetBatchStore(scratch_path(spark, "store"))
    load = send_files(spark, path, SPEC, store, sep=" ", parallelism=3, batch_size=16, on_error="fail")
    assert _rows(store.read(spark).select(SPEC.columns)) == sorted((i % 40, i, 0.5, f"n{i}") for i in range(200))
    receipts = load.receipts.collect()
    assert sum(r.rows for r in receipts) == 200 and {r.partition for r in receipts} <= {0, 1, 2}
    assert load.metrics().first().rows_valid == 200


def test_bindings_are_checked(spark):
    for options in ({"columns": ["id", "at"]}, {"columns": ["id", "run", "at", "else"]}, {"columns": ["id", "run", "at", "at"]}):
        with pytest.raises(ValueError):
            convert_files(spark, "unused", SPEC, "unused", **options)


def test_trailing_empty_fields(spark):
    path = _folder(spark, a=b"a,,\n,\n")
    assert [r.fields for r in scan_text(spark, path).orderBy("line_no").collect()] == [["a"], []]
    kept = scan_text(spark, path, keep_trailing_empty=True).orderBy("line_no").collect()
    assert [r.fields for r in kept] == [["a", "", ""], ["", ""]]


def test_part_files_are_numbered_in_the_order_of_their_parts(spark, tmp_path):
    for part, text in ((100000, "c\n"), (99999, "a\nb\n"), (100001, "d\n")):
        (tmp_path / f"part-{part:05d}-x.txt").write_text(text)
    lines = read_lines(spark, str(tmp_path), number_across_files=True)
    assert sorted((r["line_no"], r["line"]) for r in lines.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_texts_are_written_under_their_names(spark):
    names = ["run 1/a+b%20é.csv", "run 1/sub/c.csv", "d.csv"]
    rows = [(n, i, f"{n} {i}") for n in names for i in (10, 9, 2, 2)] + [("d.csv", 11, None)]
    path = scratch_path(spark, "texts")
    written = write_texts(spark.createDataFrame(rows, "file_name string, line_no long, line string"), path)
    assert _rows(written) == sorted([(names[0], 3), (names[1], 3), (names[2], 4)])
    got = read_lines(spark, path).withColumn("file_name", name_below(spark, path))
    want = [(n, i, f"{n} {k}") for n in names for i, k in ((1, 2), (2, 9), (3, 10))] + [("d.csv", 4, "")]
    assert _rows(got) == sorted(want)
    with pytest.raises(Exception, match="can't be the name"):
        write_texts(spark.createDataFrame([("../x", 1, "")], "file_name string, line_no long, line string"), path)


def test_listed_files_have_their_own_options(spark):
    # Made up for the test: the later file has other columns, blanks for commas and a Latin-1 byte.
    path = _folder(spark, a=b"1,0.5,x\n2,0.5,x\n", b=b"0.5  1 y\n0.5  2 caf\xe9\n", unlisted=b"9,9.0,z\n")
    rows = [("a.txt", ["id", "at", "note"], ",", "NIO", 7), ("b.txt", ["at", "id", "note"], " ", "MappedFile", 7), ("none.txt", ["id"], ",", "NIO", 0)]
    files = spark.createDataFrame(rows, "file_name string, columns array<string>, sep string, reader string, nr int")
    load = {"constants": {"run": F.col("nr")}, "rejects_path": scratch_path(spark, "rejects")}
    with pytest.raises(FileNotFoundError, match="none.txt"):
        convert_listed(spark, path, files, SPEC, scratch_path(spark, "tables"), **load)
    table = convert_listed(spark, path, files.where("nr > 0"), SPEC, scratch_path(spark, "tables"), **load)
    assert _rows(table.read()) == [(1, 7, 0.5, "y"), (2, 7, 0.5, "x")]
    assert [(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(load["rejects_path"]).collect()] == [("b.txt", 2, "encoding")]


def test_positions_sort_as_line_numbers(spark):
    path = _folder(spark, a="".join(f"{i}\n" for i in range(5000)).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        lines = read_lines(spark, path, numbered=False)
        assert lines.rdd.getNumPartitions() > 5
        assert [r.line for r in lines.orderBy("file_name", "line_no").collect()] == [str(i) for i in range(5000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
