"""Groups against comparing the sets of every pair."""

import random

import pytest

from ledgerlens.llm import jaccard


def plain_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    """Number of shingles and smallest reachable id of each text."""
    sets = {i: plain_set(t) for i, t in texts.items()}
    links = {i: [j for j, y in sets.items() if x and y and 100 * len(x & y) >= 80 * len(x | y)] for i, x in sets.items()}
    group = {i: i for i in sets}
    while True:
        new = {i: min([group[i], *(group[j] for j in links[i])]) for i in sets}
        if new == group:
            return {i: (len(sets[i]), group[i]) for i in sets}
        group = new


def found_groups(documents):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.jaccard_groups(documents).collect()}


def test_groups_equal_comparing_every_pair(corpus):
    assert found_groups(corpus) == plain_groups({r.doc_id: r.text for r in corpus.collect()})


def test_chains_of_edits_and_a_large_group_lose_no_link(spark):
    """Made-up texts: many edits of one text, most of them too far from each
    other to link, and chains whose ends have little in common."""
    r = random.Random(3)
    base, chain = ([f"{kind}{i}" for i in range(100)] for kind in ("word", "step"))
    texts = []
    for _ in range(120):
        words = base.copy()
        for _ in range(r.choice([1, 2, 3, 4])):
            words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
        texts.append(" ".join(words))
    words = chain[:80]
    for _ in range(25):
        words[r.randrange(len(words))] = f"other{r.randrange(10**6)}"
        texts.append(" ".join(words))
    r.shuffle(texts)
    expected = plain_groups(dict(enumerate(texts)))
    assert 3 < len({g for _, g in expected.values()}) < 100
    assert found_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)) == expected


@pytest.mark.parametrize("shared,linked", [(8, True), (7, False)])
def test_the_threshold_is_exact(spark, shared, linked):
    """Sets of 9 shingles each that share 8 (of 10 in all: 0.8), or 7."""
    one = "a b c d e f g h i j k l m"
    other = " ".join([*one.split()[: 4 + shared], *("x" * (9 - shared))])
    found = found_groups(spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string"))
    assert found == {1: (9, 1), 2: (9, 1 if linked else 2)}


def test_rows_without_an_id(spark):
    rows = [(None, "one two three four five six"), (4, "one two three four five six"), (None, None)]
    found = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == [(4, 2, 4), (None, 0, None), (None, 2, 4)]


def test_repeated_ids_with_other_texts(spark):
    one, near, other = "a b c d e f g h i j k l m", "a b c d e f g h i j k l x", "p q r s t u v w"
    rows = [(1, one), (1, other), (1, one), (2, near), (2, None), (None, other), (None, near), (3, other)]
    found = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 9, 1), (1, 4, 1), (1, 9, 1), (2, 9, 1), (2, 0, 2), (None, 4, 1), (None, 9, 1), (3, 4, 1)], key=str)


def test_shingles_of_several_rows_know_their_smallest_row(spark):
    rows = [(7, 3, [1, 2], [10, 11, 12]), (4, 2, [2, 0], [12, 10]), (9, 1, [0, 1], [13]), (8, 2, [1, 1], [12, 14])]
    classes = spark.createDataFrame(rows, "row long, n long, spread array<int>, first array<long>")
    found = jaccard.shared_prefixes(classes).select("shingle", "row", "at", "leader", "n", "spread").collect()
    assert sorted(map(tuple, found)) == [(10, 4, 1, 4, 2, [2, 0]), (10, 7, 0, 4, 3, [1, 2]), (12, 4, 0, 4, 2, [2, 0]), (12, 7, 2, 4, 3, [1, 2]), (12, 8, 0, 4, 2, [1, 1])]


def test_only_wanted_documents_are_cut_into_shingles(spark):
    documents = spark.createDataFrame([(1, "a b c d e f"), (2, "g h i")], "doc_id long, text string")
    wanted = spark.createDataFrame([(0, 1, 5, 5)], "row long, first_id long, high long, low long")
    plan = jaccard.shingle_sets(documents, wanted)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("MapInArrow") :], plan


def test_no_documents(no_documents):
    assert jaccard.jaccard_groups(no_documents).count() == 0
