"""Stages of the corpus pipeline on rows that share an id or have none."""

import random

import pytest

import corpus_pipeline as pipeline
from keyline.session import scratch_path

BIG = 2**60 + 1


def prose(seed):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeimnorst") for _ in range(r.randint(2, 9))) for _ in range(80))


@pytest.fixture(scope="module")
def folder(spark):
    path = scratch_path(spark, "corpus")
    spark.createDataFrame([(1, prose(9))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, stage, rows, folder):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((tuple(r) for r in stage(spark, docs, folder).collect()), key=str)


def test_one_row_of_each_group(spark, folder):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(7, a), (7, a), (7, a), (5, a), (None, a), (None, b), (None, b), (5, c)]
    assert run(spark, pipeline.one_of_each_group, rows, folder) == sorted([(5, a), (None, b), (5, c)], key=str)


def test_only_rows_with_benchmark_items_go(spark, folder):
    leak, a = prose(9), prose(1)
    rows = [(7, a), (7, a), (7, leak), (None, leak), (None, a), (BIG, a)]
    assert run(spark, pipeline.clean_of_benchmarks, rows, folder) == sorted([(7, a), (7, a), (None, a), (BIG, a)], key=str)


def test_secrets_are_masked_row_by_row(spark, folder):
    # The password is made up for the test.
    secret, masked, a = "x password=abcdefghijklmnop y", "x [SECRET] y", prose(1)
    rows = [(7, secret), (7, secret), (7, a), (None, secret), (None, a)]
    assert run(spark, pipeline.without_secrets, rows, folder) == sorted([(7, masked), (7, masked), (7, a), (None, masked), (None, a)], key=str)


def test_every_row_gets_token_ids(spark, folder):
    rows = [(7, "one two"), (7, "one two"), (None, "one two"), (BIG, "")]
    assert [r[0] for r in run(spark, pipeline.token_ids, rows, folder)] == [r[0] for r in sorted(rows, key=str)]
