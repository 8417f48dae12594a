"""Near words against comparing every pair, and forms against a plain loop."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa

from ledgerlens.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def plain_variants(occurrences):
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= 7 and k >= 2}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(xs, key=lambda x: (-n[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if n[x] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def found_variants(spark, occurrences):
    words = spark.createDataFrame([(w,) for w in occurrences], "word string").repartition(3)
    return {tuple(r) for r in spelling.spelling_variants(words).collect()}


def test_variants_equal_comparing_every_pair(spark):
    """Invented words over few letters, so that many are near, some accented or beyond 16 bits."""
    r = random.Random(4)
    words = ["".join(r.choices("abé😀"[: r.choice([2, 2, 3, 4])], k=r.choice([6, 7, 7, 8, 8, 9, 12]))) for _ in range(700)]
    occurrences = [w for w in words for _ in range(r.choice([1, 2, 3, 25, 300]))]
    expected = plain_variants(occurrences)
    assert sum(f is not None for _, f, *_ in expected) > 50
    assert found_variants(spark, occurrences) == expected


def test_forms_are_followed_to_the_last(spark):
    """Made-up spellings, each ten times as frequent as the one before."""
    chain = ["letterbox", "letterbax", "lettarbax", "lettarbux", "lattarbux"]
    occurrences = [w for i, w in enumerate(chain) for _ in range(2 * 10**i)]
    roots = {w: r for w, _, r, *_ in found_variants(spark, occurrences)}
    assert roots == dict.fromkeys(chain, "lattarbux")


def test_lists_that_span_batches(spark, monkeypatch):
    r = random.Random(5)
    occurrences = 2 * ["common" + "".join(r.choices("abc", k=r.randint(3, 5))) for _ in range(400)]
    monkeypatch.setattr(spelling, "TOGETHER", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert found_variants(spark, occurrences) == plain_variants(occurrences)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_lists_of_many_branches_take_little_memory():
    """Invented words that begin alike and go on with any letter."""
    r = random.Random(6)
    words = sorted({"com" + "".join(r.choices("abcdefghijklmnopqrstuvwxyzäöüß", k=5)) for _ in range(5000)})
    table = pa.table({"side": [0] * len(words), "shorter": [7] * len(words), "head": ["com"] * len(words), "spelled": words})
    tracemalloc.start()
    try:
        for _ in spelling._pairs(table):
            pass
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()


def test_pairs_are_the_same_however_many_branches_are_followed_at_once(monkeypatch):
    r = random.Random(7)
    words = sorted({"common" + "".join(r.choices("abc", k=r.randint(5, 6))) for _ in range(150)})
    table = pa.table({"side": [0] * len(words), "shorter": [11] * len(words), "head": ["commo"] * len(words), "spelled": words})
    expected = {(a, b) for a in words for b in words if one_edit(a, b) and min(len(a), len(b)) == 11}
    for at_once in (1, 3, 100, 1 << 16):
        monkeypatch.setattr(spelling, "AT_ONCE", at_once)
        found = [(p["word"], p["near"]) for batch in spelling._pairs(table) for p in batch.to_pylist()]
        assert len(found) == len(expected) and set(found) == expected


def test_words_of_odd_texts(spark, corpus, no_documents):
    rows = [(1, "Große Élan-Vital x"), (2, None), (3, "12 中文"), (None, "ABC abc")]
    words = spelling.word_occurrences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, words.collect()), key=str) == sorted([(1, "große"), (1, "Élan"), (1, "vital"), (1, "x"), (None, "abc"), (None, "abc")], key=str)
    assert spelling.spelling_variants(spelling.word_occurrences(no_documents)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",), ("x" * 50000,), ("x" * 50000,)], "word string")).count() == 1
