"""PageRank agrees with a dense power iteration over the same edges."""

import numpy as np

from compare import duck
from ledgerlens.operators import graph
from ledgerlens.plans import graph_jobs

A = "TIMESTAMPTZ '2024-01-30 18:00:00+00'"


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = duck(sf001).execute(
        f"""SELECT lower("from"), lower("to"), count(*) FROM native_transfers
        WHERE tx_block_time <= {A} AND "from" IS NOT NULL AND "to" IS NOT NULL
          AND TRY_CAST(value AS HUGEINT) > 0 AND lower("from") <> lower("to") GROUP BY 1, 2"""
    ).fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r2 = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(r2 - r).sum() < 1e-15:
            break
        r = r2
    got = {a: x for a, x in graph_jobs.wallet_pagerank(spark, sf001).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in idx.items():
        assert abs(got[v] - r[i]) <= 1e-3 * r[i]


def test_rounds_move_numbers_instead_of_names(spark, monkeypatch):
    kept, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: kept.append(dict(df.dtypes)) or cut(df))
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("b", "c", 3.0)], "src string, dst string, weight double")
    ranks = dict(graph.pagerank(edges, rel_error=0.1).collect())
    assert sorted(ranks) == ["a", "b", "c"] and abs(sum(ranks.values()) - 1) < 1e-9
    assert len(kept) > 6 and all("string" not in types.values() for types in kept[2:])
