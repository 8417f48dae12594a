"""The broadcast check measures rows and bytes; the join result never depends on it."""

from pyspark.sql import functions as F

from ledgerlens.operators.joins import is_small, join_small


def test_row_bound(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("a"))
    assert is_small(df, max_rows=10)
    assert not is_small(df, max_rows=9)


def test_byte_bound(spark):
    df = spark.createDataFrame([("x" * 100,), ("y" * 100,), (None,)], "a string")
    assert is_small(df, max_rows=10, max_bytes=200)
    assert not is_small(df, max_rows=10, max_bytes=199)


def test_fixed_width_and_nested_columns(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, None)], "n bigint, xs array<int>")
    # Two 8-byte longs, and "[1,2]" as 5 bytes of JSON.
    assert is_small(df, max_rows=10, max_bytes=21)
    assert not is_small(df, max_rows=10, max_bytes=20)


def test_empty_side(spark):
    assert is_small(spark.createDataFrame([], "a string"))


def test_join_result_is_the_same_either_way(spark):
    big = spark.createDataFrame([(i % 5, i) for i in range(50)], "k int, v int")
    small = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c"), (None, "d")], "k int, s string")
    for how in ["inner", "left", "left_anti", "left_semi"]:
        want = sorted(big.join(small, "k", how).collect())
        assert sorted(join_small(big, small, "k", how).collect()) == want
        assert sorted(join_small(big, small, "k", how, max_rows=1).collect()) == want
