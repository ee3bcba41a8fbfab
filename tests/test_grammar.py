"""The strict number grammar, token by token."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.functions.grammar import convert_token

# (token, int, double); None means the token does not convert.
CASES = [
    ("7", 7, 7.0),
    ("+7", 7, 7.0),
    ("007", 7, 7.0),
    (" 7", None, 7.0),
    ("7 ", None, 7.0),
    ("7\r", None, 7.0),
    ("7.0", None, 7.0),
    ("1e3", None, 1000.0),
    ("", None, None),
    ("1_0", None, None),
    ("2147483648", None, 2147483648.0),
    ("1.5d", None, 1.5),
    ("1.5F", None, 1.5),
    ("0x1p3", None, 8.0),
    ("0x1.8p1", None, 3.0),
    ("NaN", None, float("nan")),
    ("-Infinity", None, float("-inf")),
    ("nan", None, None),
    ("inf", None, None),
    ("1e400", None, float("inf")),
    ("٧", None, None),
    ('"7"', None, None),
    ("n/a", None, None),
    ("1.", None, 1.0),
    (".5", None, 0.5),
    (" 7", None, None),
]


#: Tokens in range for bigint but not for int.
LONG_ONLY = {"2147483648": 2147483648}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, float) and math.isnan(b):
        return math.isnan(a)
    return a == b


@pytest.fixture(scope="module")
def converted(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    rows = df.select(
        "t",
        convert_token(F.col("t"), T.IntegerType()).alias("i"),
        convert_token(F.col("t"), T.LongType()).alias("l"),
        convert_token(F.col("t"), T.DoubleType()).alias("d"),
        convert_token(F.col("t"), T.FloatType()).alias("f"),
    ).collect()
    return {r.t: r for r in rows}


@pytest.mark.parametrize("token,as_int,as_double", CASES)
def test_token(converted, token, as_int, as_double):
    r = converted[token]
    assert _same(r.i, as_int)
    assert _same(r.l, LONG_ONLY.get(token, as_int))
    assert _same(r.d, as_double)


def test_int_range(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("-9223372036854775808",), ("9223372036854775808",)], "t string")
    r = df.select(convert_token(F.col("t"), T.IntegerType()).alias("i"), convert_token(F.col("t"), T.LongType()).alias("l")).collect()
    assert [x.i for x in r] == [2147483647, None, None, None]
    assert [x.l for x in r] == [2147483647, 2147483648, -9223372036854775808, None]


def test_float_rounds_the_literal_directly(spark):
    df = spark.createDataFrame([("0.1",), ("16777217",), ("1.5d",)], "t string")
    r = df.select(convert_token(F.col("t"), T.FloatType()).alias("f")).collect()
    assert [x.f for x in r] == [pytest.approx(0.10000000149011612, abs=0), 16777216.0, 1.5]


def test_text_is_unchanged(spark):
    df = spark.createDataFrame([("  Käfig-22 ",), ("",)], "t string")
    r = df.select(convert_token(F.col("t"), T.StringType()).alias("s")).collect()
    assert [x.s for x in r] == ["  Käfig-22 ", ""]
