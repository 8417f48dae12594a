"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Whitened embeddings have uncorrelated components of unit variance.  The
principal components come from alternating products of the centred vectors X
with a direction, u = Xv, and back, v = X'u.  Every new u and v is made
orthogonal to all earlier ones; the norms that remain form a small bidiagonal
matrix, whose singular values and vectors give the deviations and components.

Each step is one pass over the vectors: a task multiplies its block both ways
and returns a single vector.  A left vector u, as long as the corpus, is never
stored: it is X times a short combination w, from which its products with
earlier ones follow too.

Vectors lie on a grid of whole numbers, so sums over any number of them, in any
order, are exact; each distinct vector counts once in the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch

#: Components that are returned.
COMPONENTS = 16

#: Grid steps of one unit, and the number that stands for 0.
STEPS, ORIGIN = 64, 1_000_000

#: Share of the variance that counts as rounding.
ROUNDING = 1e-14


def on_grid(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the embedding as whole numbers.

    Null embeddings and those with null, infinite or not-a-number entries go,
    and so do those whose length isn't the most frequent one.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + ORIGIN)
    valid = embeddings.filter(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    width = valid.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return valid.filter(F.size("embedding") == (width["width"] if width else 0)).select("vec_id", x.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, as distances from the origin."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1) - ORIGIN


def packed(points: DataFrame) -> DataFrame:
    """Each distinct vector once, in blocks of many: block (bytes), kind (of number), n and sums."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                x = x.astype(np.result_type(np.min_scalar_type(x.min()), np.min_scalar_type(x.max())))
                yield pa.RecordBatch.from_pylist([{"block": x.tobytes(), "kind": x.dtype.str, "n": len(x), "sums": x.sum(0, dtype=np.int64).tolist()}], _BLOCK)

    return points.select("x").distinct().mapInArrow(pack, "block binary, kind string, n long, sums array<long>")


_BLOCK = pa.schema([("block", pa.binary()), ("kind", pa.string()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])


@dataclass
class Fit:
    """What the distinct vectors give: their number, exact sums (of distances
    from the origin), components (one per column) and their variances, the
    total variance, and how far whitened vectors are from uncorrelated."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(Fraction(s, self.n)) for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ (self.components / np.sqrt(self.variances))


class Blocks:
    """The packed vectors, centred and multiplied in the tasks that hold them."""

    def __init__(self, table: DataFrame) -> None:
        self._table = table
        sums = table.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).orderBy("pos").collect()
        self.n = table.agg(F.sum("n")).first()[0] or 0
        self.sums = [int(s) for _, s in sums]
        self._mean = np.array([float(Fraction(s, self.n)) for s in self.sums])

    def total(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over the blocks of ``of(centred vectors)``, an array; one array per task reaches Spark's driver."""
        mean = self._mean

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = 0.0
            for batch in batches:
                for block, kind in zip(batch.column("block"), batch.column("kind"), strict=True):
                    found = found + of(np.frombuffer(block.as_buffer(), kind.as_py()).reshape(-1, len(mean)) - mean)
            if np.ndim(found):
                yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], ["found"])

        return sum(np.frombuffer(r["found"]) for r in self._table.select("block", "kind").mapInArrow(run, "found binary").collect())


def _orthogonal(x: np.ndarray, to: np.ndarray) -> np.ndarray:
    """``x`` without its parts along the rows of ``to``; twice, since the first time leaves rounding errors."""
    for _ in range(2):
        x = x - to.T @ (to @ x)
    return x


def bidiagonalise(blocks: Blocks, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Components (one per column), largest variance first, their variances, and the total variance.

    Steps go on until no direction is left, or until the wanted components
    stand and what was not looked at yet is too little to hold a larger one.
    """
    d = len(blocks.sums)
    draw = np.random.default_rng(0)
    total = float(blocks.total(lambda x: np.array([(x * x).sum()]))[0])
    v, w, p = np.zeros((0, d)), np.zeros((0, d)), np.zeros((0, d))  # right vectors; left ones are X @ w, and p is X' X w
    b = np.zeros((d + 1, d + 1))
    ahead, beta = draw.standard_normal(d), 0.0
    while len(v) < d and total > 0:
        j = len(v)
        new = _orthogonal(ahead, v)
        v = np.vstack([v, new / np.linalg.norm(new)])
        left = v[j] - beta * w[j - 1] if j else v[j]
        back = blocks.total(lambda x, left=left: x.T @ (x @ left))
        for _ in range(2):
            along = w @ back  # products with the earlier left vectors
            left, back = left - along @ w, back - along @ p
        alpha = np.sqrt(max(left @ back, 0.0))
        if alpha**2 <= ROUNDING * total:
            alpha, left, back = 0.0, np.zeros(d), np.zeros(d)
        w, p = np.vstack([w, left / (alpha or 1.0)]), np.vstack([p, back / (alpha or 1.0)])
        ahead = _orthogonal(p[j], v)
        beta = float(np.linalg.norm(ahead))
        b[j, j] = alpha
        if beta**2 <= ROUNDING * total:  # this part is complete: go on in a direction of its own
            ahead, beta = draw.standard_normal(d), 0.0
        b[j, j + 1] = beta
        u, s, q = np.linalg.svd(b[: j + 1, : j + 1])
        unseen = total - (b[: j + 1, : j + 1] ** 2).sum()
        if unseen <= ROUNDING * total:
            break
        if j >= components:
            unsettled = np.abs(beta * u[j, :components] * s[:components]).max()
            if unsettled <= ROUNDING * total and max(s[components] ** 2, unseen) + alpha * beta <= s[components - 1] ** 2:
                break
    if not len(v):
        return np.zeros((d, 0)), np.zeros(0), 0.0
    s, q = s[:components], q[:components]
    found = s**2 > ROUNDING * total * d
    return (q[found] @ v).T, s[found] ** 2 / blocks.n, total / blocks.n


def fit_whitening(points: DataFrame, scratch: Scratch, components: int = COMPONENTS) -> Fit | None:
    """Fit on the distinct vectors of ``points``; None if there is none."""
    table = scratch.keep(packed(points))
    blocks = Blocks(table)
    if not blocks.n:
        return None
    fit = Fit(blocks.n, blocks.sums, *bidiagonalise(blocks, components))
    k = len(fit.variances)
    if k:
        scaled = fit.components / np.sqrt(fit.variances)
        covariance = blocks.total(lambda x: ((x @ scaled).T @ (x @ scaled)).ravel()).reshape(k, k) / fit.n
        fit.identity_error = float(np.abs(covariance - np.eye(k)).max())
    scratch.drop(table)
    return fit


def _deviations(x: np.ndarray, fit: Fit) -> list[int | None]:
    """Sum of (n * x - sums) squared of each vector, exact; None if a long cannot hold it."""
    largest = max(map(abs, [fit.n * int(x.min()), fit.n * int(x.max()), *fit.sums]))
    exact = np.int64 if 4 * largest**2 * len(fit.sums) < 2**63 else object
    squares = ((fit.n * x.astype(exact) - np.array(fit.sums, exact)) ** 2).sum(1)
    return [int(s) if s < 2**63 else None for s in squares]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each embedding and component.

    vec_id, component (from 1, by falling variance), n (distinct vectors of the
    fit), deviation (squared distance from the mean times n squared, exact;
    null beyond the range of a long), whitened, explained (the component's
    share of the variance) and identity_error (largest difference between the
    covariance of the whitened vectors and the identity).  ``on_grid`` says
    which embeddings are left out; repeated rows stay.  Components without
    variance are not returned, so equal vectors alone give no rows.
    """
    scratch = Scratch(embeddings.sparkSession, "whitening")
    points = scratch.keep(on_grid(embeddings.select("vec_id", "embedding")))
    fit = fit_whitening(points, scratch, components)
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if fit is None or not batch.num_rows or not len(fit.variances):
                continue
            x, k = _matrix(batch), len(fit.variances)
            row = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), fit.n)),
                pa.array(_deviations(x, fit), pa.int64()).take(pa.array(row)), pa.array(fit.whitened(x).ravel()),
                pa.array(np.tile(fit.variances / fit.total, len(x))), pa.array(np.full(len(row), fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    return points.mapInArrow(project, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
