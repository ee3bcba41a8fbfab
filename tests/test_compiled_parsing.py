"""Lines are parsed by compiled code: the JVM interprets methods above a fixed size, many times slower."""

import re

import pytest

from keyline.plans.context import PARTICLE, TargetLoad, landing

LARGEST_COMPILED = 8000


@pytest.mark.parametrize("modes", [("insert",), ("insert", "update", "delete")])
def test_generated_methods_are_compiled(spark, folders, capsys, modes):
    t = TargetLoad(landing(spark, folders["sf0.001"]), PARTICLE, modes)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan doesn't show its code before it runs
    try:
        t.typed().explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= LARGEST_COMPILED
