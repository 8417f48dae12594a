"""Vectorised scans over batches of texts.

Spark hands tasks Arrow batches; these helpers view the UTF-8 bytes of a text
column as one numpy array, so that words, lines and substring hashes of many
texts are found together.  Batches are cut into pieces of a few megabytes to
bound the memory of a task, whatever the number of rows; only a text that is
longer than a piece is held alone, and whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text scanned together.
PIECE_BYTES = 2 << 20

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240130).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(29))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            up, down = np.full(size, _BASE, _U), np.full(size, pow(_BASE, -1, 2**64), _U)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=_U), np.cumprod(down, dtype=_U)
        return self.up, self.down


_POWERS = _Powers()


class Rolling:
    """Hashes of any slices ``[a, b)`` of a sequence of 64-bit values, in
    constant time each: equal slices hash alike wherever they lie."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _POWERS.get(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, _U)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((self._sums[b] - self._sums[a]) * self._down[a])


class TextBlock:
    """The texts of an Arrow string array as bytes; a null text is empty.

    ``data`` holds the bytes of all texts in a row and text ``i`` is
    ``data[offsets[i]:offsets[i + 1]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[at[0] : at[-1]]
        self.offsets = at - at[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_bytes(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def rolling(self) -> Rolling:
        return Rolling(_BYTE_VALUES[self.data])

    def runs(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes of one kind other
        than 0 that lie within one text; ``kind`` has a number per byte."""
        if not len(kind):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.ones(len(kind) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[self.offsets] = True
        cuts = np.flatnonzero(edge)
        full = kind[cuts[:-1]] != 0
        return cuts[:-1][full], cuts[1:][full]

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum of ``marks`` (a number per byte) over each text."""
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return np.diff(sums[self.offsets])


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds at most ``PIECE_BYTES`` of
    ``column``, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, whether the same key also stands elsewhere."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def later_copies(keys: np.ndarray) -> np.ndarray:
    """One mark fewer than the number of copies for each key that repeats."""
    order = np.argsort(keys)
    out = np.zeros(len(keys), bool)
    out[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return out
