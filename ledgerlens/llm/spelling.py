"""Spelling variants: words one edit apart, grouped under their frequent form.

Two words are near if one inserted, deleted or replaced character tells them
apart.  The vocabulary is sorted, so neighbours share long prefixes.  Comparing
a word with the list fills a matrix of edit distances row by row, one row for
each character of the listed word; of a row only the three cells around the
diagonal can hold a distance of one.  Listed words with a common prefix share
its rows: the length of that prefix says how many are taken over.  As soon as a
prefix is more than one edit away, the whole range of words behind it is
skipped.

One edit leaves the first or the last half of a word as it was.  So words are
dealt to lists by their first half, and once more, spelled backwards, by their
last half; every list is compared with itself only.  The lists of a task advance
together by one character, a bounded number of branches at a time, so that a task
holds little beside its lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch

#: Runs of Latin letters.
WORD = r"[A-Za-zÀ-ÿ]+"

#: Characters and occurrences that a word needs.
MIN_LENGTH, MIN_COUNT = 7, 2

#: How many times as frequent as a word its form must be.
FORM_RATIO = 10

#: Words that are compared in one go; a longer list is held whole.
TOGETHER = 1 << 16

#: Branches that are followed at once, and pairs that are handed on at once.
AT_ONCE = 1 << 16

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(documents: DataFrame) -> DataFrame:
    """doc_id and word, a row for each word of each text, with A-Z lowered."""
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return documents.select("doc_id", F.explode(words).alias("word")).withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, how often it occurs, of the words that are long and frequent enough."""
    long = words.filter(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def sorted_lists(words: DataFrame) -> DataFrame:
    """side, shorter, head and spelled, sorted by these within each partition.

    Words that are one edit apart share a list named by the length of the
    shorter one and by its first half (side 0) or, backwards, its last (side 1).
    """
    length = F.length("word")
    half = lambda side: F.floor((F.col("shorter") + side) / 2).cast("int")
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("spelled")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("spelled")))
    each = words.select("word", F.explode(F.array(length, length - 1)).alias("shorter")).select("shorter", F.explode(sides).alias("s"))
    each = each.select("s.side", "shorter", "s.spelled")
    keyed = each.withColumn("head", F.substring("spelled", F.lit(1), half(F.col("side"))))
    keys = ["side", "shorter", "head"]
    return keyed.repartition(*keys).sortWithinPartitions(*keys, "spelled").select(*keys, "spelled")


class _Lists:
    """Sorted lists of words as one array of characters."""

    def __init__(self, words: list[str], new_list: np.ndarray) -> None:
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.characters = np.append(np.frombuffer("".join(words).encode("utf-32-le"), np.int32), np.int32(0))
        self.first = np.flatnonzero(new_list)
        self.last = np.append(self.first[1:], len(words))
        # A word that shares exactly t characters with the one before it opens a new branch at depth t.
        shared = self._shared_prefixes(new_list)
        self._branches = np.sort(shared * (len(words) + 1) + np.arange(len(words)))

    def _shared_prefixes(self, new_list: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each word and the one before it; -1 for the first of a list."""
        shared = np.full(len(self.lengths), -1)
        alike, depth = np.flatnonzero(~new_list), 0
        while len(alike):
            shared[alike] = depth
            alike = alike[np.minimum(self.lengths[alike], self.lengths[alike - 1]) > depth]
            alike = alike[self.characters[self.starts[alike] + depth] == self.characters[self.starts[alike - 1] + depth]]
            depth += 1
        return shared

    def character(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Characters of words; -1 beyond their ends."""
        inside = (at >= 0) & (at < self.lengths[word])
        return np.where(inside, self.characters[np.where(inside, self.starts[word] + at, 0)], -1)

    def branches(self, low: np.ndarray, high: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ranges of words that share ``depth`` characters part at the next one: place of the first cut, and number of parts."""
        size = len(self.lengths) + 1
        first = np.searchsorted(self._branches, depth * size + low + 1)
        return first, np.searchsorted(self._branches, depth * size + high) - first + 1

    def parted(self, low: np.ndarray, high: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of ranges as ``branches`` found them: number of the range, and the parts' bounds."""
        of = np.repeat(np.arange(len(low)), n)
        place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        cut = self._branches[np.minimum(first[of] + place - 1, len(self._branches) - 1)] % (len(self.lengths) + 1)
        start = np.where(place == 0, low[of], cut)
        return of, start, np.where(place == n[of] - 1, high[of], np.append(start[1:], 0))


def near_words(lists: _Lists, heads: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all words (x, y) of one list that are one edit apart, each pair both ways, some at a time.

    ``heads`` has the number of characters that all words of each list share.
    """
    size = lists.last - lists.first
    low, high, depth = (np.repeat(v, size) for v in (lists.first, lists.last, heads))
    word = np.flatnonzero(high - low > 1)
    row = np.tile(np.array([1, 0, 1], np.int8), (len(word), 1))  # distances of the shared prefix to the word's first depth - 1, depth and depth + 1 characters
    waiting = [(word, low[word], high[word], depth[word], row)]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while waiting:
        word, low, high, depth, row = waiting.pop()
        ended = lists.lengths[low] == depth  # the first word of a range may be its prefix itself
        longer = lists.lengths[word] - depth
        near = ended & (np.abs(longer) <= 1)
        near[near] = row[near, longer[near] + 1] == 1
        found.append((word[near], low[near]))
        low = low + ended
        left = low < high
        word, low, high, depth, row = word[left], low[left], high[left], depth[left], row[left]
        first, parts = lists.branches(low, high, depth)
        if parts.sum() > 2 * AT_ONCE and len(parts) > 1:
            cuts = np.flatnonzero(np.diff(np.cumsum(parts) // AT_ONCE)) + 1
            waiting += zip(*(np.split(v, cuts) for v in (word, low, high, depth, row)), strict=True)
            continue
        of, low, high = lists.parted(low, high, first, parts)
        word, depth, row = word[of], depth[of], row[of]
        next_one = lists.character(low, depth)
        before, same, after = (row[:, k] + (lists.character(word, depth + k - 1) != next_one) for k in range(3))
        before = np.minimum(before, row[:, 1] + 1)
        same = np.minimum(same, np.minimum(row[:, 2], before) + 1)
        row = np.stack([before, same, np.minimum(after, same + 1)], axis=1)
        go_on = row.min(axis=1) <= 1
        if go_on.any():
            waiting.append((word[go_on], low[go_on], high[go_on], depth[go_on] + 1, row[go_on]))
        if not waiting or sum(len(x) for x, _ in found) >= AT_ONCE:
            x, y = zip(*found, strict=True)
            yield np.concatenate(x), np.concatenate(y)
            found = []


def _pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The near words among whole lists; a pair is taken where its shorter word
    names the list, and backwards only if its first half differs."""
    words = table.column("spelled").to_pylist()
    side, shorter = table.column("side").to_numpy(), table.column("shorter").to_numpy()
    heads = table.column("head").to_pylist()
    new = np.array([True, *(a != b for a, b in zip(heads[1:], heads, strict=False))]) | np.append(True, (side[1:] != side[:-1]) | (shorter[1:] != shorter[:-1]))
    lists = _Lists(words, new)
    for x, y in near_words(lists, np.fromiter((len(heads[i]) for i in lists.first), np.int64, len(lists.first))):
        named = np.minimum(lists.lengths[x], lists.lengths[y]) == shorter[x]
        pairs = []
        for i, j in zip(x[named].tolist(), y[named].tolist(), strict=True):
            a, b = words[i], words[j]
            if side[i]:
                a, b = a[::-1], b[::-1]
                if a[: shorter[i] // 2] == b[: shorter[i] // 2]:
                    continue
            pairs.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in range(2)], ["word", "near"])


def near_pairs(words: DataFrame) -> DataFrame:
    """word and near: all distinct ``word`` of the table that are one edit apart, each pair both ways."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            same = np.ones(batch.num_rows, bool)
            for key in ("side", "shorter", "head") if batch.num_rows else ():
                same &= pc.equal(batch.column(key), batch.column(key)[-1]).to_numpy(zero_copy_only=False)
            ended = batch.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0  # the last list may go on in the next batch
            if ended and held + ended >= TOGETHER:
                yield from _pairs(pa.Table.from_batches([*waiting, batch.slice(0, ended)]))
                waiting, held, batch = [], 0, batch.slice(ended)
            waiting.append(batch)
            held += batch.num_rows
        if held:
            yield from _pairs(pa.Table.from_batches(waiting))

    return sorted_lists(words).mapInArrow(scan, "word string, near string")


def follow_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """word and root: from each word over its form to the last one.

    A form is far more frequent than its word, so no way is a circle; each
    round doubles the steps that a row has taken.
    """
    roots = scratch.keep(forms.toDF("word", "root"))
    while True:
        ahead = roots.toDF("root", "ahead")
        if not roots.join(ahead, "root").take(1):
            return roots
        roots = scratch.keep(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root")))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n of every distinct word.

    ``words`` has a ``word`` for each occurrence; nulls count as none.  n is the
    number of occurrences and n_near that of near words.  form is the near word
    that occurs most (ties: the smallest), if it occurs ``ratio`` times as often
    as the word, else null; root is the last word that forms lead to.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    counted = scratch.keep(vocabulary(words, min_length, min_count))
    known = near_pairs(counted).join(counted.toDF("near", "near_n"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = known.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear: Column = -F.col("best.less") >= F.col("n") * ratio
    each = counted.join(near, "word", "left").select(
        "word", F.when(clear, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, -F.col("best.less")).alias("form_n")
    )
    each = scratch.keep(each)
    roots = follow_forms(each.filter("form is not null").select("word", "form"), scratch)
    return each.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
