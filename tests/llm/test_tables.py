"""Intermediate tables leave nothing but themselves."""

import time

from ledgerlens.llm import tables


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f for f in files.mkString("\n").split("\n") if "/shuffle_" in f}


def test_kept_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(tables.SHUFFLE_CLEANUP)
    counts = spark.range(10_000).selectExpr("hash(id) % 100 as k").groupBy("k").count()
    table = tables.Scratch(spark, "test").keep(counts)
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(tables.SHUFFLE_CLEANUP) == setting
    assert sorted(table.collect()) == sorted(counts.collect())
    assert shuffle_files(spark) - before  # a query that is not kept leaves its own
