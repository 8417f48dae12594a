"""The distributed last-fraction split flags the same rows as percent_rank."""

import hashlib

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.split import flag_last_fraction


def _brute(spark, keys, fraction):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    pr = df.withColumn("f", F.percent_rank().over(Window.orderBy("k")) >= F.lit(fraction))
    return {r.k: r.f for r in pr.collect()}


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.8, 1.0])
@pytest.mark.parametrize(
    "keys",
    [
        [hashlib.md5(str(i).encode()).hexdigest() for i in range(257)],
        # Many keys sharing one prefix, plus a few elsewhere.
        [f"abcd{i:04d}" for i in range(50)] + ["0000", "ffff", "abce"],
        ["only"],
        ["a", "b"],
        [f"{i:03d}" for i in range(11)],
    ],
)
def test_matches_percent_rank(spark, keys, fraction):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.f for r in flag_last_fraction(df, "k", fraction, "f").collect()}
    assert got == _brute(spark, keys, fraction)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert flag_last_fraction(df, "k", 0.8, "f").count() == 0
