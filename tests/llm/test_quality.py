"""The quality rules against plain Python counts, and on invented junk."""

import re

import numpy as np

from ledgerlens.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = [i for i, w in enumerate(windows) if windows.count(w) > 1] if len(words) < 2000 else range(len(windows))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n_repeat = len({i + k for i in twice for k in range(8)})
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), n_repeat, n < 20 or 100 * n_repeat > 30 * n


def test_counts_equal_plain_python(corpus):
    out = quality.quality_rules(corpus, corpus.filter("doc_id % 2 = 0"))
    assert out.columns[:3] == ["doc_id", "source", "size"]
    texts = {r.doc_id: r.text for r in corpus.collect()}
    rows = out.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_junk_is_rejected_and_clean_text_kept(spark):
    clean = [f"The {a} {b} walks by the old river and the {b} {a} sees many small boats that pass on the calm water today." for a in ("cat", "dog", "cow", "fox") for b in ("man", "boy", "girl", "aunt")]
    junk = [" ".join(w + "###" for w in t.split()) for t in clean[:3]]
    docs = spark.createDataFrame(list(enumerate(clean + junk)), "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality.quality_rules(docs, docs.filter(f"doc_id < {len(clean)}")).collect()}
    assert sorted(r.doc_id for r in quality.good_documents(docs, docs.filter(f"doc_id < {len(clean)}")).collect()) == [i for i in kept if kept[i]]
    assert [kept[i] for i in range(len(kept))] == [True] * len(clean) + [False] * len(junk)


def test_no_documents_and_no_trusted_ones(no_documents, corpus):
    assert quality.quality_rules(no_documents, no_documents).count() == 0
    assert not np.any(quality.log_ratios(*quality.ngram_counts(corpus, no_documents)))
