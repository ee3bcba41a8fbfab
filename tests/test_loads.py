"""Loads end to end: exact fixture values, round trips, idempotence, plans and file layout."""

import datetime as dt
import glob
import math
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from keyline.operators import keyed
from keyline.operators.convert import typed_records
from keyline.operators.sinks import ParquetBatchStore, render_delimited, write_batched, write_sorted_files
from keyline.plans.incremental import replay
from keyline.plans.context import TargetLoad
from keyline.operators.convert import LoadRejected
from keyline.plans.offline import bulk_convert, resolve_partitioned
from keyline.session import scratch_path
from keyline.sources import storage
from keyline.sources.landing import Landing
from keyline.sources.textfiles import read_lines, scan_text
from keyline.spec import TableSpec

LINES = "file_name string, line_no bigint, line string"
FILES = "file_name string, target string, mode string, columns array<string>, sep string, reader string, landed_at timestamp_ntz"

PARTICLE = TableSpec.of(
    "casedep.particle",
    "part_id int, time double, block string, family int, par_type int, subdom int, "
    "xcoord double, xvelo double, ycoord double, yvelo double, zcoord double, zvelo double",
    ["part_id"],
    ["time"],
)
FIELD_ORDER = ["time", "part_id", "xcoord", "ycoord", "zcoord", "xvelo", "yvelo", "zvelo", "par_type", "subdom", "family"]


def _local(path):
    return path.removeprefix("file:")


def _fixture_rows():
    """The ten-row trajectory sample: values by the sample's formulas, in decimal."""
    rows = []
    for i in range(10):
        step = Decimal("0.0001") * i
        rows.append(
            [
                "0.00016",
                str(11650 + i),
                str(Decimal("0.0838947") + step),
                str(Decimal("0.0253881") + step),
                str(Decimal("0.00635271") + step),
                "0.001569789950735867",
                "0.003401139983907342",
                "0.001958969980478287",
                "2",
                "1520",
                "2",
            ]
        )
    return rows


def _files(spark, names, columns, sep=",", reader="NIO", mode="insert"):
    return spark.createDataFrame(
        [(n, "casedep.particle", mode, columns, sep, reader, dt.datetime(2026, 3, 2)) for n in names], FILES
    )


def test_particle_sample_exact(spark):
    text = "\n".join(",".join(r) for r in _fixture_rows()) + "\n"
    path = _local(scratch_path(spark, "sample"))
    os.makedirs(path)
    with open(f"{path}/test.csv", "w") as fh:
        fh.write(text)
    lines = read_lines(spark, path)
    files = lines.select("file_name").distinct().crossJoin(_files(spark, ["x"], FIELD_ORDER).drop("file_name"))
    typed = typed_records(lines, files, PARTICLE, FIELD_ORDER)
    rows = typed.orderBy("line_no").collect()
    assert len(rows) == 10 and all(r.valid for r in rows)
    for i, r in enumerate(rows):
        assert r.line_no == i + 1
        assert r.part_id == 11650 + i and r.time == 0.00016
        assert r.xcoord == float(Decimal("0.0838947") + Decimal("0.0001") * i)
        assert r.zcoord == float(Decimal("0.00635271") + Decimal("0.0001") * i)
        assert r.xvelo == 0.001569789950735867 and r.zvelo == 0.001958969980478287
        assert (r.par_type, r.subdom, r.family) == (2, 1520, 2)


def _rows_lines(spark, rows, name="f1"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(rows)], LINES)


def test_last_line_wins_across_files(spark):
    cols = ["part_id", "time", "family"]
    spec = TableSpec.of("t.p", "part_id int, time double, family int", ["part_id"], ["time"])
    lines = spark.createDataFrame(
        [("b", 1, "1,0.5,2"), ("a", 9, "1,0.5,1"), ("b", 2, "1,-0.0,7"), ("a", 1, "1,0.0,6"), ("b", 3, "1,NaN,3"), ("a", 2, "1,NaN,4")],
        LINES,
    )
    files = _files(spark, ["a", "b"], cols)
    typed = typed_records(lines, files, spec, cols)
    out = resolve_partitioned(typed.where("valid"), spec, cols).collect()
    got = {(r.part_id, "nan" if math.isnan(r.time) else r.time): r.family for r in out}
    assert got == {(1, 0.5): 2, (1, 0.0): 7, (1, "nan"): 3}


def _random_table(spark, n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    specials = [float("nan"), float("inf"), -0.0, 1e-300, 2.0 ** 60]
    for i in range(n):
        pid = rnd.choice([17587891077137, 11, 12, 13, 14]) if i % 3 else 1000 + i
        t = i / 7.0
        vals = [rnd.choice(specials) if rnd.random() < 0.05 else rnd.uniform(-1, 1) for _ in range(6)]
        block = rnd.choice([None, "", "  Käfig-22 ", "区域-2", "n/a"])
        rows.append((pid, t, block, i % 5, 2, 1000 + i, *vals))
    schema = PARTICLE.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return spark.createDataFrame(rows, "part_id bigint, " + schema.split(",", 1)[1])


def test_render_then_load_is_identity(spark):
    spec = TableSpec.of("t.particle", _random_table(spark, 5).schema, ["part_id"], ["time"])
    table = _random_table(spark)
    path = scratch_path(spark, "render")
    render_delimited(table, ",").write.text(path)
    lines = read_lines(spark, path)
    files = lines.select("file_name").distinct().crossJoin(_files(spark, ["x"], spec.columns).drop("file_name"))
    root = scratch_path(spark, "tables")
    back = bulk_convert(lines, files, spec, spec.columns, root).read()
    expected = table.withColumn("block", F.coalesce("block", F.lit("")))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_fail_mode_writes_nothing(spark):
    spec = TableSpec.of("t.p", "part_id int, time double, family int", ["part_id"], ["time"])
    lines = _rows_lines(spark, ["1,0.5,2", "2,0.5,3", "3,0.5,x"])
    files = _files(spark, ["f1"], spec.columns)
    root = scratch_path(spark, "tables")
    with pytest.raises(LoadRejected, match="f1:3"):
        bulk_convert(lines, files, spec, spec.columns, root, on_error="fail")
    assert not os.path.exists(_local(root))


def test_fresh_load_has_one_shuffle_and_no_python(spark):
    spec = TableSpec.of("t.p", "part_id int, time double, family int", ["part_id"], ["time"])
    lines = _rows_lines(spark, ["1,0.5,2"])
    files = _files(spark, ["f1"], spec.columns)
    typed = typed_records(lines, files, spec, spec.columns)
    plan = resolve_partitioned(typed.where("valid"), spec, spec.columns).sortWithinPartitions(
        *spec.primary_key
    )._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_sorted_files_group_each_key_once(spark):
    table = _random_table(spark, 2000)
    spec = TableSpec.of("t.particle", table.schema, ["part_id"], ["time"])
    path = _local(scratch_path(spark, "sorted"))
    write_sorted_files(table.repartition(5), spec, path)
    seen = {}
    for f in glob.glob(f"{path}/*.parquet"):
        t = pq.read_table(f).to_pydict()
        keys = list(zip(t["part_id"], t["time"]))
        assert keys == sorted(keys)
        for pid in set(t["part_id"]):
            assert pid not in seen
            seen[pid] = f
    assert spark.read.parquet(path).count() == 2000


def test_bulk_load_files_are_grouped_and_sorted(spark):
    table = _random_table(spark, 3000)
    spec = TableSpec.of("t.particle", table.schema, ["part_id"], ["time"])
    path = scratch_path(spark, "render")
    render_delimited(table, ",").write.text(path)
    lines = read_lines(spark, path)
    files = lines.select("file_name").distinct().crossJoin(_files(spark, ["x"], spec.columns).drop("file_name"))
    root = scratch_path(spark, "tables")
    t = bulk_convert(lines, files, spec, spec.columns, root)
    folder = _local(f"{t.path}/{t.current()[1]}")
    owner = {}
    for f in glob.glob(f"{folder}/*.parquet"):
        d = pq.read_table(f).to_pydict()
        keys = list(zip(d["part_id"], d["time"]))
        assert keys == sorted(keys)
        for pid in set(d["part_id"]):
            assert owner.setdefault(pid, f) == f
    assert sum(1 for _ in owner) == table.select("part_id").distinct().count()


def test_batches_are_bounded_and_complete(spark):
    table = _random_table(spark, 5000)
    spec = TableSpec.of("t.particle", table.schema, ["part_id"], ["time"])
    store = ParquetBatchStore(scratch_path(spark, "store"))
    receipts = write_batched(table, spec, store, batch_size=100, parallelism=4).collect()
    assert all(1 <= r.rows <= 100 for r in receipts)
    assert sum(r.rows for r in receipts) == 5000
    back = store.read(spark)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    files = glob.glob(f"{store.root}/*.parquet")
    owner = {}
    for f in files:
        part = os.path.basename(f).split("-")[1]
        for pid in set(pq.read_table(f, columns=["part_id"]).column(0).to_pylist()):
            assert owner.setdefault(pid, part) == part


def test_store_on_other_storage(spark, tmp_path, monkeypatch):
    def locate(uri):
        assert uri.startswith("hdfs://shared/")
        return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), uri.removeprefix("hdfs://shared/")

    monkeypatch.setattr(storage, "locate", locate)
    store = ParquetBatchStore("hdfs://shared/deep/store")
    assert store.read(spark, "n long").count() == 0
    for attempt in range(2):
        writer = store(3, attempt)
        for n in range(2):
            writer.write_batch(pa.table({"n": [n]}))
    assert sorted(storage.file_names(store.root)) == ["part-00003-000000.parquet", "part-00003-000001.parquet"]
    assert pq.read_table(tmp_path / "deep/store").column("n").to_pylist() == [0, 1]


def test_repeated_writes_to_a_file_uri(spark):
    table = _random_table(spark, 300)
    spec = TableSpec.of("t.particle", table.schema, ["part_id"], ["time"])
    store = ParquetBatchStore("file://" + _local(scratch_path(spark, "store")))
    for _ in range(2):
        write_batched(table, spec, store, batch_size=100, parallelism=2)
    back = store.read(spark)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_lost_batches_are_an_error(spark):
    # Every use of this storage starts empty, as the disks of other machines do.
    table = _random_table(spark, 300)
    spec = TableSpec.of("t.particle", table.schema, ["part_id"], ["time"])
    with pytest.raises(FileNotFoundError):
        write_batched(table, spec, ParquetBatchStore("mock:///store"), parallelism=2)


def test_line_numbers_across_splits(spark):
    path = _local(scratch_path(spark, "text"))
    os.makedirs(path)
    lines = [f"{i},{'x' * (i % 50)}" for i in range(20000)]
    lines[5] = ""
    with open(f"{path}/big.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_lines(spark, path).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in got] == lines
    assert [r.line_no for r in got] == list(range(1, 20001))


def _brute_replay(base, events, cols, key):
    """Apply events one at a time, as a keyed store would."""
    table = {tuple(r[k] for k in key): dict(r) for r in base}
    for ev in sorted(events, key=lambda e: e["seq"]):
        if ev["mode"] == "delete":
            if ev["time"] is None:
                table = {k: v for k, v in table.items() if k[0] != ev["part_id"]}
            else:
                table.pop((ev["part_id"], ev["time"]), None)
            continue
        k = (ev["part_id"], ev["time"])
        row = table.get(k, {c: None for c in cols})
        row["part_id"], row["time"] = k
        for c in ev["bound"]:
            row[c] = ev[c]
        table[k] = row
    return sorted((tuple(r[c] for c in cols) for r in table.values()), key=repr)


def test_replay_matches_one_at_a_time(spark):
    rnd = random.Random(3)
    cols = ["part_id", "time", "block", "family", "xvelo"]
    spec = TableSpec.of("sim.particle", "part_id bigint, time double, block string, family int, xvelo double", ["part_id"], ["time"])
    catalog = spark.createDataFrame(
        [("sim.particle", i, c, t, r, k) for i, (c, t, r, k) in enumerate(
            [("part_id", "bigint", "partition", 0), ("time", "double", "clustering", 0), ("block", "text", None, None),
             ("family", "int", None, None), ("xvelo", "double", None, None)])],
        "target string, position int, column_name string, data_type string, key_role string, key_position int",
    )
    base = [{"part_id": p, "time": float(t), "block": None, "family": p, "xvelo": 0.5} for p in range(1, 5) for t in range(3)]
    bindings = {
        "insert": ["part_id", "time", "family", "xvelo"],
        "update": ["part_id", "time", "block"],
        "delete": ["part_id", "time"],
        "drop": ["part_id"],
    }
    files, lines, events = [], [], []
    seq = 0
    for fi in range(8):
        kind = rnd.choice(list(bindings))
        name = f"f{fi}"
        mode = "delete" if kind == "drop" else kind
        files.append((name, "sim.particle", mode, bindings[kind], ",", None, dt.datetime(2026, 3, 2 + fi)))
        for ln in range(1, 6):
            p, t = rnd.randint(1, 5), float(rnd.randint(0, 3))
            vals = {"part_id": p, "time": t, "family": rnd.randint(0, 9), "xvelo": rnd.random(), "block": rnd.choice(["a", " b ", "ç"])}
            lines.append((name, ln, ",".join(str(vals[c]) for c in bindings[kind])))
            seq += 1
            ev = {"seq": seq, "mode": mode, "bound": [c for c in bindings[kind] if c not in ("part_id", "time")], **vals}
            if kind == "drop":
                ev["time"] = None
            events.append(ev)
    land = Landing(
        lines=spark.createDataFrame(lines, LINES),
        files=spark.createDataFrame(files, FILES),
        catalog=catalog,
    )
    t = TargetLoad(land, "sim.particle", ("insert", "update", "delete"))
    got = replay(spark.createDataFrame([tuple(r[c] for c in cols) for r in base], spec.schema), t).collect()
    want = _brute_replay(base, events, cols, ["part_id", "time"])
    assert sorted((tuple(r) for r in got), key=repr) == want


def test_delete_by_partition_key_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "c")], "k bigint, v string")
    keys = spark.createDataFrame([(2,), (2,), (None,), (9,)], "k bigint")
    out = keyed.delete_by_key(df, keys, ["k"]).collect()
    assert sorted(map(repr, out)) == sorted(map(repr, [df.collect()[0], df.collect()[1]]))


def test_scan_text_files(spark):
    path = _local(scratch_path(spark, "text"))
    os.makedirs(path)
    # Made-up dump for the test: a header, a CRLF line, a blank line, trailing and repeated separators.
    with open(f"{path}/dump.txt", "w", newline="") as fh:
        fh.write("time|part_id\r\n0.5|11||\n\n  \n|12|\n")
    rows = sorted((r.line_no, r.fields) for r in scan_text(spark, path, "|").collect())
    assert rows == [(1, ["time", "part_id"]), (2, ["0.5", "11"]), (5, ["", "12"])]
    collapsed = sorted((r.line_no, r.fields) for r in scan_text(spark, path, "|", "MappedFile").collect())
    assert collapsed == [(1, ["time", "part_id"]), (2, ["0.5", "11"]), (4, ["  "]), (5, ["12"])]
    with pytest.raises(ValueError):
        scan_text(spark, path, "||")
