"""Net changes, resampling and the table by subdomain on small made-up rows."""

import math

import pytest

from keyline.plans import derived
from keyline.session import scratch_path

NAN = float("nan")


def test_changed_rows(spark):
    schema = "id int, v double, note string"
    old = spark.createDataFrame([(1, 0.0, "a"), (2, NAN, None), (3, 1.0, "x"), (4, 2.0, "y")], schema)
    new = spark.createDataFrame([(1, -0.0, "a"), (2, NAN, ""), (4, 3.0, "Y"), (5, None, None)], schema)
    got = {r.id: (r.change, r.changed, r.v, r.note) for r in derived.changed_rows(old, new, ["id"]).collect()}
    assert set(got) == {2, 3, 4, 5}
    assert got[2][:2] == ("update", ["note"]) and math.isnan(got[2][2]) and got[2][3] == ""
    assert got[3] == ("delete", None, None, None)
    assert got[4] == ("update", ["v", "note"], 3.0, "Y")
    assert got[5] == ("insert", None, None, None)


def test_resample(spark):
    rows = [
        (1, -0.005, 0.0), (1, 0.005, 10.0), (1, 0.03, 20.0),  # neighbours before the grid and across empty steps
        (1, 0.02, NAN), (1, None, 5.0), (1, NAN, 5.0),  # left out
        (2, 0.29, 7.0), (2, 0.58, 7.5),  # products with 100 that round below the step
        (3, 0.0031, 1.0), (3, 0.0032, 2.0),  # between two grid times
        (4, 1.995, 1.0), (4, 2.005, 3.0), (4, 1e300, 9.0),  # the last step has a later neighbour
    ]
    table = spark.createDataFrame([(p, t, x, x, x) for p, t, x in rows], "part_id long, time double, xcoord double, ycoord double, zcoord double")
    got = {(r.part_id, r.k): (r.xcoord, r.gap) for r in derived.resample(table).collect()}
    assert {k for p, k in got if p == 1} == {0, 1, 2, 3}
    assert got[1, 0] == pytest.approx((5.0, 0.01)) and got[1, 1] == pytest.approx((12.0, 0.025)) and got[1, 3] == (20.0, 0.0)
    assert {k for p, k in got if p == 2} == set(range(29, 59))
    assert got[2, 29] == (7.0, 0.0) and got[2, 58] == (7.5, 0.0)
    assert not any(p == 3 for p, _ in got)
    assert {k for p, k in got if p == 4} == {200} and got[4, 200] == pytest.approx((2.0, 0.01))


def test_rows_without_subdomain_are_quarantined(spark, folders):
    root = scratch_path(spark, "tables")
    written = derived.particles_by_subdomain(spark, folders["odd"], root)
    stored = derived.particle_table(spark, folders["odd"])
    quarantined = spark.read.parquet(f"{root}/rejects/*")
    assert quarantined.where("subdom is not null").count() == 0
    assert written.count() + quarantined.count() == stored.count()
