"""Fingerprints and groups against comparing every pair."""

import numpy as np
import xxhash

from ledgerlens.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups_of(fps):
    group = {i: i for i in fps}
    while True:
        new = {i: min(group[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 2) for i in fps}
        if new == group:
            return group
        group = new


def test_groups_equal_comparing_every_pair(corpus):
    fps = {r.doc_id: plain_fingerprint(r.text) for r in corpus.collect()}
    rows = simhash.simhash_groups(corpus).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {r.doc_id: r.component_id for r in rows} == groups_of(fps)
    kept = simhash.keep_one_per_group(corpus)
    assert kept.columns == corpus.columns
    assert {r.doc_id for r in kept.collect()} == set(groups_of(fps).values())


def test_shards_lose_no_link(spark, monkeypatch):
    r = np.random.default_rng(5)
    seeds = r.integers(0, 2**63, 300, dtype=np.uint64)
    chain = [seeds]
    for _ in range(4):  # walks of one or two flipped bits
        chain.append(chain[-1] ^ (np.uint64(1) << r.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << r.integers(0, 64, 300).astype(np.uint64)))
    fps = np.unique(np.concatenate(chain))
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", 64)
    df = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    edges = simhash.link_fingerprints(df).collect()
    at = {int(x): i for i, x in enumerate(fps.view(np.int64))}
    found = simhash.merge(np.arange(len(fps)), np.array([at[e.src] for e in edges]), np.array([at[e.dst] for e in edges]))
    i, j = np.nonzero(np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 2)
    assert (found == simhash.merge(np.arange(len(fps)), i, j)).all()


def test_no_documents(no_documents):
    assert simhash.simhash_groups(no_documents).count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    copy, other, third = "one text that stands here several times", "a text that nothing else resembles at all", "yet another text of its own kind"
    rows = [(None, copy), (7, copy), (7, copy), (9, copy), (None, other), (7, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(simhash.keep_one_per_group(docs).collect(), key=lambda r: r.text)
    assert [(r.doc_id, r.text) for r in kept] == [(None, other), (7, copy), (7, third)]
