"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs used as letters become plain letters, and what is no letter
becomes a space.  One Aho-Corasick automaton then finds every lexicon term at
the start of a word, and every exception phrase, which cancels the term that it
begins with.  The weights found are summed, normalised by the text's length
and turned into a probability.

Terms are word beginnings, so that inflected forms count.  They and their
weights are learned from labelled documents: counts of documents by class.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.textscan import pieces
from ledgerlens.operators.joins import join_small

#: Most labelled documents that a model is fitted on (those with the smallest hashes of their ids).
MAX_TRAINING = 20_000

#: Letters of a term; fewest toxic documents with it (at least, and as a share of all); least log odds.
TERM_LETTERS, MIN_DOCUMENTS, MIN_SHARE, MIN_WEIGHT = (4, 9), 4, 0.01, 2.5

#: A longer form of a term replaces it if it keeps this share of the term's toxic documents.
SAME_TERM = 0.95

#: Harmless phrases that begin with a word which may be toxic.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "idiot proof", "stupid simple")

#: Letters written with look-alikes of other scripts, and with digits and signs.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁαεικνορτυχ", "abekmhopctyxijsdaeikvoptux", strict=True))
SUBSTITUTES = dict(zip("0134578@$", "oieastbas", strict=True))


class _Folding(dict):
    """Translation of every character, found when first met."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        plain = unicodedata.normalize("NFKC", c).lower()
        plain = LOOK_ALIKES.get(plain) or SUBSTITUTES.get(plain) or plain
        self[code] = plain if plain.isalpha() else "" if unicodedata.category(c) in ("Mn", "Cf") else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> str:
    """``text`` in plain lower-case letters, words parted by spaces, with a space at either end."""
    return f" {text.translate(_FOLDING)} "


@dataclass
class ToxicityModel:
    """Term weights, and the logistic curve over the normalised sum."""

    weights: dict[str, float]
    slope: float = 1.0
    intercept: float = -3.0
    exceptions: tuple[str, ...] = EXCEPTIONS
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._automaton.add_word(f" {term}", (len(term), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(fold(phrase), (len(phrase) + 1, None))
            self._automaton.make_automaton()
        return self._automaton

    def strength(self, text: str) -> float:
        """Sum of the weights found, by the square root of the text's words."""
        folded = fold(text)
        if not self.weights:
            return 0.0
        found: dict[int, float] = {}
        harmless = set()
        for end, (size, weight) in self.automaton().iter(folded):
            if weight is None:
                harmless.add(end - size)
            else:
                found[end - size] = max(weight, found.get(end - size, 0.0))
        total = sum(w for at, w in found.items() if at not in harmless)
        return total / np.sqrt(10 + len(folded.split())) if total else 0.0

    def probability(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(10 * strength) + self.intercept)))


def choose_terms(counts: list[tuple[str, int, int]], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Weights of the terms among word beginnings with their toxic and clean documents."""
    least = max(MIN_DOCUMENTS, MIN_SHARE * n_toxic)
    odds = {t: float(np.log((a + 0.5) / (n_toxic + 1)) - np.log((b + 0.5) / (n_clean + 1))) for t, a, b in counts if a >= least}
    toxic = {t: a for t, a, _ in counts if t in odds}
    chosen: dict[str, float] = {}
    for term in sorted((t for t in odds if odds[t] >= MIN_WEIGHT), key=lambda t: (len(t), t)):
        if any(term[:n] in chosen for n in range(TERM_LETTERS[0], len(term))):
            continue
        chosen[term] = odds[term]
    longer = sorted(odds, key=lambda t: (len(t), t))
    for term in list(chosen):
        best = max((t for t in longer if t.startswith(term) and toxic[t] >= SAME_TERM * toxic[term]), key=len)
        chosen[best] = odds[best] if best == term else max(chosen.pop(term), odds[best])
    return chosen


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> ToxicityModel:
    """Learn terms and weights from ``labels`` (doc_id, toxic 0 or 1) and their texts.

    At most ``max_training`` labelled documents are used; rows without a label
    are not.  Without toxic or clean documents the model finds nothing.
    """
    known = labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_training)
    training = join_small(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), chosen, "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(piece.column("text").to_pylist(), piece.column("toxic").to_pylist(), strict=True):
                words = set(fold(text).split())
                seen[toxic].update({w[:n] for w in words for n in range(TERM_LETTERS[0], min(len(w), TERM_LETTERS[1]) + 1)})
                seen[toxic][""] += 1
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "toxic": pa.array([seen[1][t] for t in terms], pa.int64()), "clean": pa.array([seen[0][t] for t in terms], pa.int64())})

    sums = training.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = [tuple(r) for r in sums.filter((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") * 4 > F.col("clean")) | (F.col("term") == "")).collect()]
    n_toxic, n_clean = next(((a, b) for t, a, b in rows if t == ""), (0, 0))
    if not n_toxic or not n_clean:
        return ToxicityModel({})
    model = ToxicityModel(choose_terms([r for r in rows if r[0]], n_toxic, n_clean))
    scored = _strengths(training, model, ["toxic"]).toPandas()
    x = np.stack([np.log1p(10 * scored["strength"].to_numpy()), np.ones(len(scored))], 1)
    w, y = np.zeros(2), scored["toxic"].to_numpy(float)
    for _ in range(25):  # Newton steps of a lightly regularised logistic regression
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * w)
    model.slope, model.intercept = float(w[0]), float(w[1])
    return model


def _strengths(documents: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    types = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            strength = np.array([model.strength(t or "") for t in piece.column("text").to_pylist()], float)
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), pa.array(strength), pa.array(model.probability(strength))], [*keep, "strength", "score"])

    return documents.select(*keep, "text").mapInArrow(run, f"{types}, strength double, score double")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, strength (the normalised sum) and score (0 to 1) of every
    document; null texts count as empty, and repeated rows stay."""
    return _strengths(documents, model, ["doc_id"])
