"""Differences recovered from fingerprints against sets of paragraphs."""

import hashlib

from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints
from ledgerlens.llm.tables import Scratch


def test_versions_differ_by_their_paragraphs(corpus):
    pairs = fingerprints.edit_halves(fingerprints.with_next_text(corpus)).cache()
    docs = sorted(corpus.select("doc_id", "text").collect(), reverse=True)
    texts = [d.text or "" for d in docs]
    following = dict(zip([d.doc_id for d in docs], texts[1:] + texts[:1], strict=True))
    sets = {r.doc_id: (set(r.a), set(r.b), set(r.c)) for r in pairs.select("doc_id", *(fingerprints.paragraphs(F.col(c)).alias(x) for x, c in zip("abc", ("text", "edited", "next_text"), strict=True))).collect()}
    rows = {r.doc_id: r for r in fingerprints.compare_versions(pairs).collect()}
    assert len(rows) == len(docs)
    for d in docs:
        t, r, (a, b, c) = d.text or "", rows[d.doc_id], sets[d.doc_id]
        half = len(t) // 2
        edited = t[: len(t) - half] + following[d.doc_id][:half]
        assert r.n_chars == len(t) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.n_edited, r.n_other) == (len(a ^ b), len(a ^ c))
        assert r.near_edited == (1.0 if not a | b else (len(a) + len(b) - len(a ^ b)) / (len(a) + len(b)))
    assert rows[5].fingerprint == rows[6].fingerprint  # equal texts


def test_peeling_recovers_the_differing_digests(spark):
    pairs = spark.createDataFrame([(0, 0, list(range(200)), list(range(100, 300)), 240), (1, 0, [1, 2], [1, 2], 12)], "row long, kind int, old array<long>, new array<long>, width int")
    rows = fingerprints.peeled(fingerprints.cells(fingerprints.signed_digests(pairs.repartition("row"))), 24).collect()
    assert sorted((r.row, r.cell, r.found, r.n) for r in rows) == [(0, -1, k, 1) for k in range(100)] + [(0, -1, k, -1) for k in range(200, 300)]


def test_counting_digests_leaves_two_rows_per_table(spark):
    pairs = spark.createDataFrame([(0, 0, list(range(200)), list(range(150, 300)), 240)], "row long, kind int, old array<long>, new array<long>, width int")
    rows = fingerprints.peeled(fingerprints.cells(fingerprints.signed_digests(pairs.repartition("row"))), 24, digests=False).collect()
    assert sorted((r.cell, r.found, r.n) for r in rows) == [(-1, -1, -100), (-1, 1, 150)]


def test_tables_that_are_too_small_are_retried(spark):
    """The widths are far too small; the last pair stays so however often they double."""
    rows = [(0, 0, list(range(50)), list(range(25, 75)), 12), (1, 0, [], [1], 12), (2, 0, list(range(3000)), [5000], 12), (3, 0, [7], [7], 12)]
    pairs = spark.createDataFrame(rows, "row long, kind int, old array<long>, new array<long>, width int")
    found = fingerprints.count_differences(pairs.repartition("row"), Scratch(spark, "fingerprints-test")).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 50), (1, 0, 1), (2, 0, 3001)]


def test_only_pairs_of_failed_tables_are_read_again(spark):
    rows = [(0, 0, list(range(50)), list(range(25, 75)), 12), (1, 0, [], [1], 12), (2, 0, list(range(3000)), [5000], 12), (2, 1, [4], [5], 12), (3, 0, [7], [7], 12)]
    pairs = spark.createDataFrame(rows, "row long, kind int, old array<long>, new array<long>, width int")
    asked = []

    def pairs_of(failed):
        asked.append(sorted(r.row for r in failed.collect()))
        return pairs.join(failed, "row", "left_semi")

    found = fingerprints.count_differences(pairs.repartition("row"), Scratch(spark, "fingerprints-test"), pairs_of).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 50), (1, 0, 1), (2, 0, 3001), (2, 1, 2)]
    assert asked == [[0, 2]]


def test_neighbours_across_blocks(spark, no_documents):
    ids = [0, 3, 1023, 1024, 5000, 900_000]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_text(df).collect()}
    assert got == {i: f"t{j}" for i, j in zip(ids, [900_000, *ids], strict=False)}
    assert fingerprints.with_next_text(no_documents).count() == 0


def test_unchanged_halves_are_seen_in_any_script(spark):
    # Made-up texts: sentences of several scripts on one line, and stretches without any mark.
    words = ["".join(chr(97 + (i * j) % 26) for j in range(2, 8)) for i in range(1, 400)]
    signs = "".join(chr(0x4E00 + i * i % 5003) for i in range(600))
    texts = [
        " ".join(f"The {w} went by." for w in words[:40]), " ".join(f"Где же {i} дом?" for i in range(40)), "".join(f"第{i}天我们去了那里。" for i in range(60)),
        " ".join(f"यह {i} घर है।" for i in range(40)), " ".join(words), signs, "x" * 3000, "again " * 500,
    ]
    df = spark.createDataFrame([(i, t, "0123456789 " * 400) for i, t in enumerate(texts)], "doc_id long, text string, next_text string")
    rows = fingerprints.compare_versions(fingerprints.edit_halves(df)).collect()
    assert len(rows) == len(texts) and all(0 < r.near_edited < 1 for r in rows), [r.near_edited for r in rows]


def test_fingerprints_grow_with_their_texts(spark):
    texts = ["One. Two.", " ".join(f"Sentence {i}." for i in range(500))]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, next_text string")
    sizes = {r.doc_id: int(r.fingerprint.split()[0], 16) for r in fingerprints.compare_versions(fingerprints.edit_halves(df)).collect()}
    assert sizes[0] == fingerprints.CELLS and sizes[1] >= 2 * 500
