"""Buckets of keys that span several tasks, and reads through their directory."""

from collections import Counter

from keyline.plans import buckets


def test_buckets_of_a_key_in_many_partitions(spark):
    nan, inf = float("nan"), float("inf")
    times = [-inf, nan, *(i / 7 for i in range(4000, 0, -1))]
    rows = [(1, t) for t in times] + [(i, 0.5) for i in range(2, 300)] + [(500, float(i)) for i in range(100)]
    found = buckets.with_buckets(spark.createDataFrame(rows, "id long, t double").repartition(8), "id", "t", 100).collect()
    assert len(found) == len(rows)
    order = sorted((r for r in found if r.id == 1), key=lambda r: (r.t != r.t, r.t))
    assert [r.bucket for r in order] == [i // 100 for i in range(len(times))]
    assert Counter(r.bucket for r in found if r.id != 1) == {0: 398}


def test_reads_by_time_use_the_directory(spark, folders, tmp_path):
    rows = buckets.split_wide_partitions(spark, folders["sf0.001"], str(tmp_path))
    widest = rows.groupBy("part_id").count().orderBy("count", ascending=False).first()["part_id"]
    want = rows.where(f"part_id = {widest} AND time BETWEEN 0.2 AND 0.7")
    assert buckets.read_range(spark, str(tmp_path), widest, 0.2, 0.7).count() == want.count() > 0
    assert buckets.read_range(spark, str(tmp_path), -5, 0.2, 0.7).count() == 0
