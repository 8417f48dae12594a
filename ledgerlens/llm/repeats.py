"""Removing passages that repeat anywhere in a corpus, byte for byte.

A passage repeats where the windows of ``length`` bytes at two positions are
equal.  Moving a row for every position of a large corpus would take many times
its size, so positions are compared in runs.  Each window of ``length`` bytes picks the
q-gram with the smallest hash in it, and neighbouring windows mostly pick the
same one.  Equal windows pick equal q-grams at equal offsets, so only runs in
the same q-gram bucket can hold equal windows:

1. a run whose whole stretch of text also stands elsewhere repeats as a whole;
   a run that is alone in its q-gram bucket holds no repeat;
2. the others are cut into cells of a few window starts, which are told apart
   in the same way by the bytes that all windows of a cell share;
3. what is still open is decided window by window.

Equal stretches are counted with partial counts in each task, and the most
frequent ones are looked up where their copies lie, so the copies of a frequent
stretch don't meet in one task.  Different stretches in one q-gram bucket do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch
from ledgerlens.llm.textscan import TextBlock, mix, pieces

#: Bytes of a passage, and of the q-grams that open the buckets.
LENGTH, GRAM = 400, 48

#: Window starts of a cell.
CELL = 12

#: Stretches of text whose copies are found without moving them.
FREQUENT = 1000

_U = np.uint64
_LOW = _U(0xFFFFFFFF)
_KEY = ["doc_id", "text_key"]
_CELLS = "lo int, hi int, anchor int, bucket long, whole long"


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    rows = np.concatenate([x, np.full(-len(x) % width, ~_U(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    n = len(x) - width + 1
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _runs(block: TextBlock, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last start, anchor, bucket and whole-stretch
    hash of each run of windows that pick the same q-gram; positions count
    from the text's start."""
    n = len(block.data)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = block.rolling()
    at = np.arange(n - gram + 1)
    grams = hashes.of(at, at + gram)
    picked = (_sliding_minimum((grams & ~_LOW) | at.astype(_U), length - gram + 1) & _LOW).astype(np.int64)
    start = np.arange(len(picked))
    text = np.searchsorted(block.offsets, start, "right") - 1
    inside = start + length <= block.offsets[text + 1]
    start, text, picked = start[inside], text[inside], picked[inside]
    if not len(start):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    first = np.flatnonzero(np.concatenate([[True], (picked[1:] != picked[:-1]) | (text[1:] != text[:-1])]))
    last = np.concatenate([first[1:], [len(start)]]) - 1
    lo, hi, anchor, text = start[first], start[last], picked[first], text[first]
    base = block.offsets[text]
    whole = mix(hashes.of(lo, hi + length) + (hi - lo).astype(_U))
    return text, lo - base, hi - base, anchor - base, grams[anchor].view(np.int64), whole.view(np.int64)


def _cut_cells(hashes, base: int, runs: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The cells of ``runs`` (rows of lo, hi, anchor) of the text at ``base``."""
    lo, hi, anchor = runs.T
    first, last = (anchor - hi) // CELL, (anchor - lo) // CELL  # cells by distance to the anchor
    n = last - first + 1
    run = np.repeat(np.arange(len(runs)), n)
    cell = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[run]
    anchor = anchor[run]
    a, b = np.maximum(lo[run], anchor - cell * CELL - CELL + 1), np.minimum(hi[run], anchor - cell * CELL)
    shared = hashes.of(base + anchor - cell * CELL, base + anchor - cell * CELL - CELL + 1 + length)
    whole = mix(hashes.of(base + a, base + b + length) + (b - a).astype(_U))
    return a, b, anchor, mix(shared + cell.astype(_U)).view(np.int64), whole.view(np.int64)


def _cut_windows(hashes, base: int, cells: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Every window start of ``cells`` as a cell of its own."""
    lo, hi, anchor = cells.T
    n = hi - lo + 1
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)
    whole = hashes.of(base + at, base + at + length).view(np.int64)
    return at, at, np.repeat(anchor, n), whole, whole


def _with_lists(texts: DataFrame, lists: DataFrame, name: str, how: str) -> DataFrame:
    """``texts`` with the column ``name`` of ``lists``; texts without a doc_id find theirs too."""
    lists = lists.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"), name)
    return texts.join(lists, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text_key")), how).select(*_KEY, "text", name)


def _refine(texts: DataFrame, open_cells: DataFrame, cut: Callable, length: int) -> DataFrame:
    """Cut the open cells of each text into smaller ones."""
    lists = open_cells.groupBy(*_KEY).agg(F.flatten(F.collect_list(F.array("lo", "hi", "anchor"))).alias("cells"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            block = TextBlock(piece.column("text"))
            hashes = block.rolling()
            given = piece.column("cells")
            ends, flat = given.offsets.to_numpy(), given.values.to_numpy().astype(np.int64)
            made = [cut(hashes, block.offsets[i], flat[ends[i] : ends[i + 1]].reshape(-1, 3), length) for i in range(len(block))]
            owner = pa.array(np.repeat(np.arange(len(block)), [len(m[0]) for m in made]))
            columns = [np.concatenate(c) for c in zip(*made, strict=True)]
            yield _cells(piece, owner, columns)

    return _with_lists(texts, lists, "cells", "inner").mapInArrow(run, f"doc_id {id_type}, text_key long, {_CELLS}")


def _cells(piece: pa.RecordBatch, owner: pa.Array, columns: list[np.ndarray]) -> pa.RecordBatch:
    keys = [piece.column(k).take(owner) for k in _KEY]
    kinds = [np.int32, np.int32, np.int32, np.int64, np.int64]
    return pa.RecordBatch.from_arrays([*keys, *(pa.array(c.astype(k)) for c, k in zip(columns, kinds, strict=True))], [*_KEY, "lo", "hi", "anchor", "bucket", "whole"])


def _unsettled(cells: DataFrame) -> DataFrame:
    """Cells that may hold a repeat though they do not repeat as a whole.

    Of equal cells one goes on to the next level if its bucket has others that
    are still open, since their windows may equal some of its own.
    """
    names = [*_KEY, "lo", "hi", "anchor"]
    each = cells.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in [*names, "bucket"]))
    unsettled = each.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("rarest")).filter("kinds > 1 and rarest = 1")
    return each.join(unsettled, "bucket", "left_semi").select(names)


def _several(cells: DataFrame) -> DataFrame:
    """The stretches of text that stand in more than one place, with their number of copies."""
    return cells.groupBy("whole").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def _repeating(cells: DataFrame, several: DataFrame) -> DataFrame:
    """Cells whose whole stretch of text is one of ``several``.

    A single stretch can own a large share of all cells, so the most frequent
    ones go to every task and only the cells of the others are shuffled.
    """
    frequent = F.broadcast(several.orderBy(F.desc("n"), "whole").limit(FREQUENT))
    others = cells.join(frequent, "whole", "left_anti").join(several, "whole", "left_semi")
    return cells.join(frequent, "whole", "left_semi").unionByName(others).select(*_KEY, "lo", "hi")


def repeated_starts(documents: DataFrame, length: int = LENGTH, gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """The texts with their keys, and (doc_id, text_key, lo, hi): ranges of
    byte positions at which a string of ``length`` bytes starts that also
    starts elsewhere."""
    scratch = Scratch(documents.sparkSession, "repeats")
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64("doc_id", text).alias("text_key"), text.alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            owner, *columns = _runs(TextBlock(piece.column("text")), length, gram)
            yield _cells(piece, pa.array(owner), columns)

    runs = scratch.keep(texts.mapInArrow(scan, f"doc_id {id_type}, text_key long, {_CELLS}"))
    cells = scratch.keep(_refine(texts, _unsettled(runs), _cut_cells, length))
    windows = scratch.keep(_refine(texts, _unsettled(cells), _cut_windows, length))
    levels = [runs, cells, windows]
    several = [scratch.keep(_several(level)) for level in levels]
    starts = scratch.keep(reduce(DataFrame.unionByName, map(_repeating, levels, several)))
    for table in (*levels, *several):
        scratch.drop(table)
    return texts, starts


def _kept(text: bytes, starts: np.ndarray, length: int) -> tuple[bytes, int]:
    """The bytes that no repeated passage covers, and the number of removed stretches."""
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, starts[:, 0], 1)
    np.add.at(edge, starts[:, 1] + length, -1)
    covered = np.cumsum(edge[:-1]) > 0
    spans = int(covered[:1].sum()) + int((covered[1:] & ~covered[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~covered].tobytes(), spans


def remove_repeats(documents: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """doc_id, kept (the bytes left), n_bytes, n_removed and n_spans of every document.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same text or another; all copies go.  Texts count as
    UTF-8, so ``kept`` may begin or end within a character.  Null texts are
    empty; a repeated row is another copy of its text.
    """
    texts, starts = repeated_starts(documents, length, gram)
    lists = starts.groupBy(*_KEY).agg(F.flatten(F.collect_list(F.array("lo", "hi"))).alias("starts"))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            block = TextBlock(piece.column("text"))
            given = piece.column("starts")
            rows = []
            for i in range(len(block)):
                text = block.text_bytes(i)
                left, spans = _kept(text, given[i].values.to_numpy().reshape(-1, 2), length) if given[i].is_valid else (text, 0)
                rows.append((left, len(text), len(text) - len(left), spans))
            kept, n_bytes, n_removed, n_spans = zip(*rows, strict=True)
            columns = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (n_bytes, n_removed, n_spans))]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = _with_lists(texts, lists, "starts", "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(run, f"doc_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long")

