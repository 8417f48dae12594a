"""Targets and copies of the source mix."""

from pyspark.sql import functions as F

from ledgerlens.llm import mixing


def plain_targets(sizes):
    """Share the total by weight again and again until no target is above twice its source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_equal_repeated_sharing(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 300, None: 5000}, {"a": 5}, {"a": 1, "b": 1, "c": 900, "d": 3, "e": 0}, {"a": 0}):
        rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        expected = plain_targets(sizes)
        assert {r.source for r in rows} == set(sizes)
        for r in rows:
            assert abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target), sizes


def test_each_source_comes_near_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 200)
    text = F.repeat(F.lit("w "), (F.col("id") * 7919 % 90 + 1).cast("int"))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"))
    mixed = mixing.mix_sources(docs)
    rows = mixed.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in rows) == 4000
    for r in rows:
        assert abs(r.taken - r.target) <= 0.01 * r.target + 100
    assert mixed.filter("taken > 2 * size or copies < 0").count() == 0
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7)).collect())


def test_odd_rows_and_the_mix_itself(corpus, no_documents):
    mixed = mixing.mix_sources(corpus)
    assert mixed.count() == corpus.count()
    assert mixed.filter("doc_id = 0").first().taken == 0
    out = mixing.mixed_documents(corpus)
    assert out.columns == corpus.columns
    assert out.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(no_documents).count() == 0 and mixing.mixed_documents(no_documents).count() == 0
