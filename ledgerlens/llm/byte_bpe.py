"""Byte-level BPE with a rank queue, and decoding.

A piece of text starts as single bytes in a linked list.  Every neighbouring
pair that the vocabulary can merge stands in the bucket of its merge rank, and
a two-level bitmap marks the buckets in use, so finding the lowest rank is two
find-first-set steps however long the piece is.  A merge changes at most two
pairs; their old entries stay in their buckets and are skipped as stale when
they come up.  A piece of ``n`` bytes thus takes about ``n log n`` steps, where
scanning for the best pair each time would take ``n * n``.

Texts are cut into words where no match of the split pattern can cross, for
many texts at once.  Each different word is merged once and remembered, and the
ids of a text are gathered from those of its words.

Ids equal those of the tiktoken library for the same ranks and split pattern.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from ledgerlens.llm.textscan import SEPARATORS, TextBlock, pieces

#: The pattern whose matches are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rank file within the tokenizer folder.
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Words whose ids a worker remembers at most; those used lately stay.
CACHE_WORDS = 500_000

#: Words that share a queue; enough to fill its buckets, few enough to bound its memory.
_QUEUE_WORDS = 8192

#: Bytes of the longest word that is remembered.
_CACHE_BYTES = 64

#: Kinds of bytes: white space, ASCII letters, other visible ASCII, parts of longer characters.
_SPACE, _LETTER, _VISIBLE, _LONG = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127], _KINDS[128:] = _VISIBLE, _LONG
_KINDS[65:91] = _KINDS[97:123] = _LETTER
_KINDS[list(SEPARATORS)] = _SPACE

#: The last two bytes of white space outside ASCII are one of the first and one of the second kind.
_WIDE_SPACE = np.zeros((2, 256), bool)
_WIDE_SPACE[0, [0xC2, 0x9A, 0x80, 0x81]] = True
_WIDE_SPACE[1, [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True

_BYTES = [bytes([i]) for i in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank of each line of a rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, f)))}


class RankQueue:
    """Buckets of positions by merge rank, with a two-level bitmap of those in use."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self._words: dict[int, int] = {}
        self._top = 0

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(position)
            return
        self.buckets[rank] = [position]
        word = rank >> 8
        self._words[word] = self._words.get(word, 0) | 1 << (rank & 255)
        self._top |= 1 << word

    def pop(self) -> tuple[int, list[int]] | None:
        """The lowest rank in use and its whole bucket, which leaves the queue."""
        if not self._top:
            return None
        word = (self._top & -self._top).bit_length() - 1
        bits = self._words[word]
        lowest = bits & -bits
        self._words[word] = bits ^ lowest
        if bits == lowest:
            self._top ^= 1 << word
        rank = (word << 8) + lowest.bit_length() - 1
        return rank, self.buckets.pop(rank)


class RecentIds:
    """Ids of words, in two halves: once the newer is full, it becomes the
    older one, and what is not asked for until the next change is forgotten."""

    def __init__(self, limit: int) -> None:
        self._half = limit // 2
        self._older: dict[bytes, bytes] = {}
        self.newer: dict[bytes, bytes] = {}

    def unknown(self, words: list[bytes]) -> list[bytes]:
        """The words whose ids are still to be found; all others are in ``newer`` then."""
        if len(self.newer) > self._half:
            self._older, self.newer = self.newer, {}
        rest = set(words).difference(self.newer)
        seen = rest.intersection(self._older)
        self.newer.update(zip(seen, map(self._older.__getitem__, seen), strict=True))
        return list(rest - seen)


def _word_starts(block: TextBlock) -> np.ndarray:
    """Where the words of the texts start in ``block.data``.

    Matches of the split pattern have white space only at their start, and no
    other character after a letter, so each of them lies within one word.
    """
    data = block.data
    kind = _KINDS[data]
    before, after = kind[:-1], kind[1:]
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = (before == _LETTER) & (after != _LETTER) & (after != _LONG) | (before == _VISIBLE) & (after == _SPACE)
    at = np.flatnonzero((before == _LONG) & (after == _SPACE)) + 1
    start[at] = ~(_WIDE_SPACE[0, data[at - 2]] & _WIDE_SPACE[1, data[at - 1]])
    start[block.offsets] = True
    return np.flatnonzero(start[:-1])


def _spelled(table: pa.Array, ids: np.ndarray, ends: np.ndarray) -> list[memoryview]:
    """The entries of ``table`` for the ids of each text, in a row."""
    _, offsets, data = table.take(pa.array(ids)).buffers()
    at = np.frombuffer(offsets, np.int64)[ends].tolist() if len(ids) else [0] * len(ends)
    view = memoryview(data if data is not None else b"")
    return [view[a:b] for a, b in zip(at, at[1:], strict=False)]


class ByteBPE:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._tokens = {str(rank): token for token, rank in ranks.items()}
        numbers = range(max(ranks.values()) + 1)
        self._token_bytes = pa.array([self._tokens.get(str(i)) for i in numbers], pa.large_binary())
        self._decimals = pa.array([f"{i} ".encode() for i in numbers], pa.large_binary())
        self._byte_ids = np.array([ranks[b] for b in _BYTES])
        self._first_ranks = np.array([[ranks.get(a + b, -1) for b in _BYTES] for a in _BYTES])
        self._split = regex.compile(pattern).findall
        self._has_words = pattern == SPLIT_PATTERN
        self._words = RecentIds(CACHE_WORDS)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of matches of the split pattern, each on its own; those of piece ``i`` are ``ids[ends[i]:ends[i + 1]]``.

        The pieces share one queue; a bucket is swept from left to right.  A
        merge that makes a pair of the same or a lower rank ends the sweep, so
        each piece sees its merges in the order that it would see alone.
        """
        known = self._ranks.get
        joined = b"".join(pieces)
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([0, *map(len, pieces)])
        token: list[bytes | None] = list(map(_BYTES.__getitem__, joined))
        ids = self._byte_ids[data].tolist()
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        first = self._first_ranks[data, np.append(data[1:], 0)]
        after[ends[1:] - 1] = before[ends[:-1]] = first[ends[1:] - 1] = -1
        order = np.argsort(first, kind="stable")
        order = order[np.count_nonzero(first < 0) :]
        cuts = np.flatnonzero(np.diff(first[order], prepend=-1, append=-1)).tolist()
        after, before, pair, order = after.tolist(), before.tolist(), first.tolist(), order.tolist()
        queue = RankQueue()
        push, in_use = queue.push, queue.buckets
        for a, b in zip(cuts, cuts[1:], strict=False):
            push(rank := pair[order[a]], order[a])
            in_use[rank] += order[a + 1 : b]
        while found := queue.pop():
            rank, positions = found
            positions.sort()
            for done, i in enumerate(positions, 1):
                if pair[i] != rank:
                    continue  # stale: the pair has changed since
                again = False
                j = after[i]
                token[i] = merged = token[i] + token[j]
                token[j] = pair[j] = pair[i] = None
                ids[i], ids[j] = rank, -1
                after[i] = k = after[j]
                if k >= 0:
                    before[k] = i
                    pair[i] = new = known(merged + token[k])
                    if new is not None:
                        if new in in_use:
                            in_use[new].append(i)
                        else:
                            push(new, i)
                        again = new <= rank
                h = before[i]
                if h >= 0:
                    pair[h] = new = known(token[h] + merged)
                    if new is not None:
                        if new in in_use:
                            in_use[new].append(h)
                        else:
                            push(new, h)
                        again = again or new <= rank
                if again:
                    for i in positions[done:]:
                        push(rank, i)
                    break
        left = np.array(ids, np.int32)
        return left[left >= 0], np.append(0, np.cumsum(left >= 0))[ends]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words as 32-bit numbers."""
        split = [self._split(w.decode()) for w in words]
        ids, ends = self.encode_pieces([p.encode() for pieces in split for p in pieces])
        at, data = (ends[np.cumsum([0, *map(len, split)])] * 4).tolist(), ids.tobytes()
        return [data[a:b] for a, b in zip(at, at[1:], strict=False)]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row; those of text ``i`` are ``ids[ends[i]:ends[i + 1]]``."""
        starts = _word_starts(block) if self._has_words else np.unique(block.offsets[:-1][np.diff(block.offsets) > 0])
        offsets = np.append(starts, len(block.data))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(block.data)]).dictionary_encode()
        different, word = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        new, known = self._words.unknown(different), self._words.newer
        for at in range(0, len(new), _QUEUE_WORDS):
            part = new[at : at + _QUEUE_WORDS]
            known.update(zip(part, self._encode_words(part), strict=True))
        found = list(map(known.__getitem__, different))
        for w in new:
            if len(w) > _CACHE_BYTES:
                del known[w]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        first = np.cumsum(size) - size
        ends = np.concatenate([[0], np.cumsum(size[word])])
        ids = np.frombuffer(b"".join(found), np.int32)[np.arange(ends[-1]) + np.repeat(first[word] - ends[:-1], size[word])]
        return ids, ends[np.searchsorted(starts, block.offsets)]

    def decimals(self, ids: np.ndarray, ends: np.ndarray) -> list[memoryview]:
        """Decimal ids of each text, joined by one space."""
        return [text[:-1] for text in _spelled(self._decimals, ids, ends)]

    def decoded(self, ids: np.ndarray, ends: np.ndarray) -> list[memoryview]:
        """Bytes of the ids of each text."""
        return _spelled(self._token_bytes, ids, ends)

    def encode_texts(self, texts: list[str]) -> list[str]:
        """Decimal ids of each text, joined by one space."""
        return [str(text, "ascii") for text in self.decimals(*self.encode(TextBlock(pa.array(texts, pa.large_string()))))]

    def decode(self, ids: str) -> bytes:
        """Bytes of decimal ids joined by one space."""
        return b"".join(map(self._tokens.__getitem__, ids.split(" "))) if ids else b""


@lru_cache(maxsize=2)
def _tokenizer(name: str, pattern: str) -> ByteBPE:
    return ByteBPE(read_ranks(SparkFiles.get(name)), pattern)


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None, rank_file: str = RANK_FILE, with_ids: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 of every document, and
    with ``with_ids`` also the ids as an array.

    The digests are those of the decimal ids joined by one space and of the
    bytes that decoding the ids gives back.  A null text counts as empty and
    has no token; repeated rows stay.  The rank file is read from
    ``tokenizer_dir`` (by default the folder that TOKENIZER_DIR names) on
    Spark's driver and sent to every executor.
    """
    documents.sparkSession.sparkContext.addFile(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], rank_file))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(rank_file, SPLIT_PATTERN)
        for piece in pieces(batches):
            ids, ends = bpe.encode(TextBlock(piece.column("text")))
            columns = {
                "doc_id": piece.column("doc_id"),
                "n_tokens": pa.array(np.diff(ends)),
                "ids_sha256": pa.array([hashlib.sha256(text).hexdigest() for text in bpe.decimals(ids, ends)]),
                "decoded_sha256": pa.array([hashlib.sha256(text).hexdigest() for text in bpe.decoded(ids, ends)]),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(run, schema)
