"""Proposed notices for small made-up files."""

import datetime as dt

from keyline.plans import notices
from keyline.session import scratch_path

FILES = [
    ("a", "sim.t", "insert", ["id", "v"], ",", None),
    ("b", "sim.t", "insert", ["v", "id"], " ", None),
    ("c", "sim.t", "delete", ["id"], ",", None),
    ("d", "sim.t", "insert", ["id", "nothing"], ";", None),  # refused, so neither its columns nor its separator count
]
LINES = {
    "a": ["1,2.5"], "1.csv": ["1,2", "3,4.5,", "3,4.5,", "x,1", ""], "2.dat": [" 7  1.5", "8 2e3"], "3.txt": ["some words;here", ";"], "4": ["5\r", "+6"],
}


def test_every_way_that_fits_some_line(spark):
    folder = scratch_path(spark, "landing")
    schemas = {
        "dump_files": "file_name string, target string, mode string, columns array<string>, sep string, reader string, landed_at timestamp_ntz",
        "dump_lines": "file_name string, line_no long, line string",
        "target_columns": "target string, position int, column_name string, data_type string, key_role string, key_position int",
        "load_log": "run_id long, file_name string, started_at timestamp_ntz, finished_at timestamp_ntz, status string",
    }
    rows = {
        "dump_files": [(*f, dt.datetime(2026, 3, 2)) for f in FILES],
        "dump_lines": [(name, no, line) for name, lines in LINES.items() for no, line in enumerate(lines, 1)] + [("1.csv", 1, "1,2")],
        "target_columns": [("sim.t", 0, "id", "bigint", "partition", 0), ("sim.t", 1, "v", "double", None, None)],
        "load_log": [],
    }
    for name, schema in schemas.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    got = {(r["file_name"], r["mode"], *r["columns"], r["sep"], r["scan"]): (r["n_read"], r["n_valid"], r["best"]) for r in notices.propose_notices(spark, folder).collect()}
    ends = {"delimited": 3, "keep_empty": 1, "collapsed": 3}
    want = {("1.csv", "insert", "id", "v", ",", scan): (4, n, n == 3) for scan, n in ends.items()}
    want |= {("1.csv", "insert", "v", "id", ",", scan): (4, 1, False) for scan in ends}
    want |= {("2.dat", "insert", "id", "v", " ", "collapsed"): (2, 2, True), ("2.dat", "insert", "id", "v", " ", "delimited"): (2, 1, False), ("2.dat", "insert", "id", "v", " ", "keep_empty"): (2, 1, False)}
    want |= {("4", "delete", "id", sep, scan): (2, 2, True) for sep in ", " for scan in ends}
    assert got == want
