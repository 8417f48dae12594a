import random

import pytest

#: Rows that every operator must cope with: null, empty, blank, repeated, very long and odd texts, all made up.
ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "same text here", "same text here", "x" * 5000, "é ü ñ 中文 😀   end", "a  b \n\n c ", "long " * 3000]


def invented_texts(n: int, seed: int = 0) -> list[str]:
    """Texts of invented words, with copies, near copies and shared passages."""
    r = random.Random(seed)
    words = ["".join(r.choices(["ka", "lo", "mi", "té", "ru", "shan", "ot"], k=r.randint(1, 4))) for _ in range(400)]
    shared = " ".join(r.choices(words, k=40))
    texts = []
    for i in range(n):
        t = "\n".join(" ".join(r.choices(words, k=r.randint(3, 25))) + "." for _ in range(r.randint(1, 12)))
        if texts and i % 5 == 0:
            t = r.choice(texts)
        elif texts and i % 5 == 1:
            t = r.choice(texts).replace("ka", "ki", 1) + " tail"
        elif i % 5 == 2:
            t = t[: len(t) // 2] + shared + t[len(t) // 2 :]
        texts.append(t)
    return texts


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with odd rows, and extra columns whose names clash with results."""
    texts = ODD_TEXTS + invented_texts(150)
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, kept string").repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(corpus):
    return corpus.filter("doc_id < 0")
