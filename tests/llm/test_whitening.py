"""Whitened embeddings against a dense eigendecomposition."""

import numpy as np
import pytest

from ledgerlens.llm import whitening
from ledgerlens.llm.tables import Scratch


def plain_whitening(vectors):
    """x, n, deviations, variances by falling size, and components of the finite vectors."""
    x = np.floor(64 * np.asarray(vectors, np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    return x, n, ((n * x - sums) ** 2).sum(1), variances[::-1], components[:, ::-1]


@pytest.fixture(scope="module")
def vectors():
    """Made-up embeddings around a few centres, with repeated rows."""
    r = np.random.default_rng(1)
    x = r.normal(size=(6, 24))[r.integers(0, 6, 700)] / 3 + r.normal(size=(700, 24)) * np.linspace(0.3, 0.05, 24)
    return np.concatenate([x, x[:50]]).astype(np.float32)


def test_rows_equal_a_dense_decomposition(spark, vectors):
    bad = [(9001, None), (9002, [1.0] * 23 + [None]), (9003, [float("nan")] * 24), (9004, [float("inf")] * 24), (9005, [1.0]), (9006, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + bad
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)).toPandas()
    x, n, deviations, variances, components = plain_whitening(vectors)
    assert len(found) == 16 * len(vectors) and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for k, rows in found.groupby("component"):
        rows = rows.sort_values("vec_id")
        assert rows.deviation.tolist() == deviations.tolist()
        assert rows.explained.iloc[0] == pytest.approx(variances[k - 1] / variances.sum(), rel=1e-10)
        expected = (x - x[np.unique(x, axis=0, return_index=True)[1]].mean(0)) @ components[:, k - 1] / np.sqrt(variances[k - 1])
        sign = np.sign(expected @ rows.whitened.to_numpy())
        assert np.abs(rows.whitened.to_numpy() - sign * expected).max() < 1e-7


def test_few_passes_where_a_few_components_hold_nearly_all(spark, monkeypatch):
    r = np.random.default_rng(2)
    x = r.normal(size=(400, 60)) * 100.0 * 0.4 ** np.arange(60)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    passes = []
    total = whitening.Blocks.total
    monkeypatch.setattr(whitening.Blocks, "total", lambda self, of: passes.append(1) or total(self, of))
    fit = whitening.fit_whitening(whitening.on_grid(table), Scratch(spark, "whitening-test"), 3)
    assert fit.variances == pytest.approx(plain_whitening(x)[3][:3], rel=1e-10)
    assert len(passes) < 25


def test_equal_variances_are_all_found(spark):
    """Corners of a box: each of the first two variances stands twice."""
    x = [[a, b, c / 2, d / 2] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1) for d in (-1, 1)]
    table = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = whitening.whiten(table).filter("vec_id = 0").orderBy("component").collect()
    assert [r.explained for r in found] == pytest.approx([0.4, 0.4, 0.1, 0.1])
    assert found[0].identity_error < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_sums_beyond_a_long(spark):
    fit = whitening.Fit(10**12, [5 * 10**12, 0], np.eye(2), np.ones(2), 2.0)
    assert whitening._deviations(np.array([[5, 0], [6, 0]]), fit) == [0, None]
