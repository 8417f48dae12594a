"""Removed passages against looking at every window of every text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import repeats


def plain_removal(texts, length):
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((kept, len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x])))
    return out


@pytest.mark.parametrize(("length", "gram"), [(400, 48), (60, 20), (25, 8)])
def test_equals_looking_at_every_window(corpus, length, gram):
    docs = sorted(corpus.select("doc_id", "text").collect())
    expected = dict(zip([d.doc_id for d in docs], plain_removal([d.text for d in docs], length), strict=True))
    rows = repeats.remove_repeats(corpus, length, gram).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == expected[r.doc_id], r.doc_id
    assert any(0 < r.n_removed < r.n_bytes for r in rows)


def test_repeated_rows_and_no_documents(spark, no_documents):
    docs = spark.createDataFrame([(1, "abcdefghij" * 3), (1, "abcdefghij" * 3), (1, "other text"), (2, "klmnopqrst")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs, 10, 4).collect()) == [(1, 0), (1, 30), (1, 30), (2, 0)]
    assert repeats.remove_repeats(no_documents).count() == 0


def test_documents_without_ids_lose_their_repeats(spark, corpus):
    texts = [d.text for d in corpus.select("text").collect()]
    docs = spark.createDataFrame([(None if i % 2 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = repeats.remove_repeats(docs, 60, 20).collect()
    assert Counter((bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows) == Counter(plain_removal(texts, 60))


def test_passages_go_from_400_bytes_on(spark):
    """The passages are invented; both have more than 50 words."""
    short, long = (" ".join(f"{w}{i:03}" for i in range(100))[:n] for w, n in (("ab", 399), ("cd", 400)))
    texts = [f"one-{short}-two", f"three+{short}+four", f"five-{long}-six", f"seven+{long}+eight", "nine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(repeats.remove_repeats(docs).collect())
    assert [r.n_removed for r in rows] == [0, 0, 400, 400, 0]
    assert [bytes(r.kept).decode() for r in rows] == [*texts[:2], "five--six", "seven++eight", "nine"]


def test_copies_of_a_frequent_stretch_stay_where_they_are(spark):
    cells = spark.range(8000, numPartitions=8).selectExpr(
        "id as doc_id", "id as text_key", "0 as lo", "1 as hi", "if(id % 4 > 0, -1, id div 8) as whole"
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = repeats._repeating(cells, repeats._several(cells)).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r.doc_id for r in found) == list(range(8000))
    assert max(Counter(r.task for r in found if r.doc_id % 4).values()) == 750
