"""Toxicity on invented texts: the insults are made-up words."""

import random

import pytest

from ledgerlens.llm import toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    r = random.Random(3)
    words = ["".join(r.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    rows = []
    for i in range(600):
        text, toxic = r.choices(words, k=30), i % 5 == 0
        if toxic:
            text[3], text[9] = r.choice(["zorgal", "zorgalen", "z0rg@l", "wuxxen"]), r.choice(["Wuxxen", "zorgal"])
        rows.append((i, " ".join(text), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(labelled):
    model = toxicity.fit_toxicity(labelled, labelled.filter("doc_id % 4 != 2"))
    assert any(t.startswith("zorg") for t in model.weights)
    held_out = toxicity.score_toxicity(labelled, model).join(labelled.select("doc_id", "toxic"), "doc_id").filter("doc_id % 4 = 2").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) and 0 <= r.score <= 1 for r in held_out)


def test_folding_and_exceptions():
    model = toxicity.ToxicityModel({"clown": 3.0})
    assert toxicity.fold("Сl0wn!") == " clown  "
    assert model.strength("such a CL0WN") > 0 and model.strength("such clowns") > 0
    assert model.strength("a clown fish swims") == 0 and model.strength("the unclown") == 0


def test_odd_rows(spark, corpus, no_documents):
    model = toxicity.fit_toxicity(no_documents, spark.createDataFrame([(None, 1), (3, None), (4, 1)], "doc_id long, toxic int"))
    rows = toxicity.score_toxicity(corpus, model).collect()
    assert len(rows) == corpus.count() and all(0 <= r.score < 0.3 for r in rows)
    assert toxicity.score_toxicity(no_documents, model).count() == 0
