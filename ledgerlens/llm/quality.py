"""Quality rules: surface counts, then a likelihood ratio of hashed n-grams.

A text's tokens (runs of word characters, and runs of ASCII punctuation) and
pairs of neighbouring tokens are hashed into a fixed number of buckets.  Two
multinomials over the buckets are counted: one over a trusted target set, one
over the whole corpus.  A document's score is the mean log ratio of the two
over its own n-grams, so that length does not matter, and every document whose
score is below a fixed threshold is rejected; nothing is drawn at random.

The counts are sums over all documents; what reaches Spark's driver is one row
per bucket, at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.textscan import SEPARATORS, Rolling, TextBlock, later_copies, mix, pieces, repeated
from ledgerlens.operators.joins import join_small

#: Hash buckets of the two multinomials.
BUCKETS = 1 << 14

#: Added to every bucket's count, as a share of an even spread of the set's n-grams.
SMOOTHING = 0.01

#: Lowest mean log ratio per n-gram that is kept.
MIN_SCORE = -0.6

#: Words of a window that counts as repeated, and fewest words of a document.
WINDOW_WORDS, MIN_WORDS = 8, 20

#: Largest share of words (in percent) that may lie in repeated windows.
MAX_REPEATED_PERCENT = 30

_KIND = np.ones(256, np.uint8)
_KIND[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 2
_KIND[list(SEPARATORS)] = 0
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[list(b"#*$%&|<>")] = 1

_COUNTS = "bucket int, n_corpus long, n_target long"
_SCORES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean"


def _grams(block: TextBlock, rolling: Rolling) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every token and token pair, and the text each belongs to."""
    a, b = block.runs(_KIND[block.data])
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = rolling.of(a, b)
    text = np.searchsorted(block.offsets, a, "right") - 1
    pair = text[1:] == text[:-1]
    both = mix(h[:-1] * np.uint64(31) + h[1:])[pair]
    grams = np.concatenate([h, both]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return grams.astype(np.int64), np.concatenate([text, text[1:][pair]])


def ngram_counts(documents: DataFrame, trusted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bucket counts over all documents and over the trusted ones.

    ``documents`` has doc_id and text; ``trusted`` has the doc_id of the target
    set (repeats count once).
    """
    ids = trusted.select("doc_id").filter("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    marked = join_small(documents.select("doc_id", "text"), ids, "doc_id", "left").select("text", "trusted")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for piece in pieces(batches):
            block = TextBlock(piece.column("text"))
            gram, text = _grams(block, block.rolling())
            chosen = pc.fill_null(piece.column("trusted"), False).to_numpy(zero_copy_only=False)
            corpus += np.bincount(gram, minlength=BUCKETS)
            target += np.bincount(gram[chosen[text]], minlength=BUCKETS)
        full = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(corpus[full]), pa.array(target[full])], ["bucket", "n_corpus", "n_target"])

    rows = marked.mapInArrow(count, _COUNTS).groupBy("bucket").agg(F.sum("n_corpus"), F.sum("n_target")).collect()
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, m in rows:
        corpus[bucket], target[bucket] = n, m
    return corpus, target


def log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of the target's share over the corpus' share of each bucket; all
    zero when either set is empty, so that nothing is rejected for it."""
    if not corpus.sum() or not target.sum():
        return np.zeros(BUCKETS)

    def share(n: np.ndarray) -> np.ndarray:
        s = n + SMOOTHING * n.sum() / BUCKETS
        return s / s.sum()

    return np.log(share(target) / share(corpus))


def _surface(block: TextBlock, rolling: Rolling) -> dict[str, np.ndarray]:
    """Counts of each text's words, symbols, repeated lines and repeated word windows."""
    data, texts = block.data, len(block)
    separator = _KIND[data] == 0
    a, b = block.runs(~separator)
    first = np.searchsorted(a, block.offsets)  # index of each text's first word
    n_words = np.diff(first)
    owner = np.repeat(np.arange(texts), n_words)
    salt = mix(np.arange(1, texts + 1).astype(np.uint64))
    covered = np.zeros(len(a) + 1, np.int64)
    if len(a) >= WINDOW_WORDS:
        k = np.arange(len(a) - WINDOW_WORDS + 1)
        k = k[owner[k] == owner[k + WINDOW_WORDS - 1]]
        twice = k[repeated(Rolling(rolling.of(a, b)).of(k, k + WINDOW_WORDS) ^ salt[owner[k]])]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + WINDOW_WORDS, -1)
    in_repeat = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    la, lb = block.runs(data != 10)
    with_word = np.searchsorted(a, lb) > np.searchsorted(a, la)
    la, lb = la[with_word], lb[with_word]
    line_owner = np.searchsorted(block.offsets, la, "right") - 1
    again = later_copies(rolling.of(la, lb) ^ salt[line_owner]) if len(la) else np.zeros(0, bool)
    return {
        "n_words": n_words,
        "word_chars": block.per_text(~separator & ((data & 0xC0) != 0x80)),
        "n_symbols": block.per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_owner[again], minlength=texts),
        "n_repeat_words": np.diff(in_repeat[first]),
    }


def _judge(texts: pa.Array, ratios: np.ndarray, min_score: float) -> dict[str, np.ndarray]:
    block = TextBlock(texts)
    rolling = block.rolling()
    out = _surface(block, rolling)
    gram, text = _grams(block, rolling)
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    out["score"] = np.bincount(text, ratios[gram], len(block)) / np.maximum(np.bincount(text, minlength=len(block)), 1)
    out["kept"] = ~out["base_failed"] & (out["score"] >= min_score)
    return out


def score_quality(documents: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """Every column of ``documents`` but its text, with counts, score and verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short, or too many words in repeated windows), score (the
    mean log ratio per n-gram; 0 without one) and kept.  A null text counts as
    empty and fails; columns of ``documents`` with these names are replaced.
    """
    added = [x.split()[0] for x in _SCORES.split(", ")]
    kept = [c for c in documents.columns if c != "text" and c.lower() not in added]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*(f"`{c}`" for c in kept)).schema), _SCORES])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            out = _judge(piece.column("text"), ratios, min_score)
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), *(pa.array(out[c]) for c in added)], [*kept, *added])

    return documents.select(*(f"`{c}`" for c in kept), "text").mapInArrow(score, schema)


def quality_rules(documents: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Count both multinomials over ``documents``, then judge every document."""
    return score_quality(documents, log_ratios(*ngram_counts(documents, trusted)), min_score)


def good_documents(documents: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that ``quality_rules`` keeps, with all their columns."""
    ratios = log_ratios(*ngram_counts(documents, trusted))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield piece.filter(pa.array(_judge(piece.column("text"), ratios, min_score)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
