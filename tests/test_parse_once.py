"""Loads read each line of text once, whatever they report beside the rows."""

import pytest

from keyline.operators import convert
from keyline.plans import incremental, offline, online
from keyline.session import scratch_path


@pytest.fixture()
def parses(monkeypatch):
    """Plans that split text, as far as they were written or returned."""
    seen, written = [], convert.materialize

    def materialize(df, purpose):
        seen.append(purpose)
        return written(df, purpose)

    monkeypatch.setattr(convert, "materialize", materialize)
    return seen


def splits_text(df):
    return "split(" in df._jdf.queryExecution().optimizedPlan().toString()


def test_counts_and_rejects_of_an_online_load(spark, folders, parses):
    root, folder = scratch_path(spark, "online"), folders["sf0.001"]
    n = online.online_load_particles(spark, folder, root).count()
    counts, rejects = spark.read.parquet(f"{root}/counts").first(), spark.read.parquet(f"{root}/rejects")
    assert parses == ["records"]
    assert counts.distinct_keys == n and counts.rows_read == counts.rows_valid + counts.rows_rejected
    assert rejects.count() == counts.rows_rejected > 0


@pytest.mark.parametrize("job", [incremental.replay_manifest])
def test_reports_read_typed_records(spark, folders, parses, job):
    assert not splits_text(job(spark, folders["sf0.001"])) and parses == ["records"]


def test_a_failed_load_leaves_no_table(spark, folders, parses):
    root = scratch_path(spark, "tables")
    with pytest.raises(convert.LoadRejected, match="nothing was written"):
        offline.validate_or_fail(spark, folders["sf0.001"], root)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{root}/sim/particle")
    assert parses == ["records"]
