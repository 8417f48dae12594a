"""Near-duplicates by SimHash, linked through vantage-point trees.

Every text gets a 64-bit fingerprint in which similar texts differ in few
bits.  Equal fingerprints collapse first, so thousands of copies cost one row.
The distinct fingerprints are then dealt to shards by the top of a
vantage-point tree: each node splits them by their Hamming distance to a
vantage point.  A fingerprint has one home shard; it also visits the shards
beyond each boundary that lies within the link distance (the triangle
inequality rules out the others), so no link across a boundary is lost.
Within a shard the same tree goes on in memory and prunes pairs.  Each shard
returns one edge per linked fingerprint, never all pairs, and the edges are
joined to components on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.tables import Scratch
from ledgerlens.llm.textscan import TextBlock, pieces
from ledgerlens.operators.graph import connected_components

#: Words of a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 3, 2

#: Fingerprints that a shard should hold at home.
SHARD_FINGERPRINTS = 16_384

#: Fingerprints from which the top of the tree is drawn; it balances shards and never decides a link.
TREE_SAMPLE = 4096

#: Sides whose product of sizes is below this are compared directly.
_DIRECT = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text; 0 if it has no word.

    ASCII letters are lowered, words joined by one space; a text of fewer
    words than a shingle is one shingle.  Repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle_words, len(words))
    spans = map(slice, starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fp, the fingerprint's bits as a signed long; null texts count as empty."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            block = TextBlock(piece.column("text"))
            fps = np.array([fingerprint(block.text_bytes(i), shingle_words) for i in range(len(block))], np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, fp long")


def distances(fps: np.ndarray, point: int) -> np.ndarray:
    """Hamming distances to ``point``."""
    return np.bitwise_count(fps ^ np.uint64(point)).astype(np.int64)


def build_tree(sample: np.ndarray, levels: int) -> list[tuple[int, int]]:
    """The top of the tree as (vantage point, radius) per node; the children
    of node ``i`` are ``2i + 1`` (within the radius) and ``2i + 2``."""
    nodes: list[tuple[int, int]] = []
    parts = [sample]
    for i in range((1 << levels) - 1):
        part = parts[i] if len(parts[i]) else sample
        point = int(part[0])
        d = distances(part, point)
        radius = int(np.median(d[1:])) if len(d) > 1 else 32
        nodes.append((point, radius))
        parts += [part[d <= radius], part[d > radius]]
    return nodes


def route(fps: np.ndarray, nodes: list[tuple[int, int]], max_bits: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Shard number, positions in ``fps`` and whether the shard is their home.

    A fingerprint visits other shards only outwards from the boundary that
    parts it from them, so two fingerprints at home in different shards meet once.
    """
    stack = [(0, np.arange(len(fps)), True)]
    while stack:
        node, at, home = stack.pop()
        if not len(at):
            continue
        if node >= len(nodes):
            yield node - len(nodes), at, home
            continue
        point, radius = nodes[node]
        d = distances(fps[at], point)
        near = at[d > radius - max_bits]  # may have a partner outside
        if home:
            outer = d > radius
            stack += [(2 * node + 1, at[~outer], True), (2 * node + 2, at[outer], True), (2 * node + 2, near[distances(fps[near], point) <= radius], False)]
        else:
            stack += [(2 * node + 1, at[d <= radius + max_bits], False), (2 * node + 2, near, False)]


def close_pairs(fps: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (l, r) of ``left`` x ``right`` at most ``max_bits`` apart, in parts."""
    stack = [(left, right)]
    while stack:
        a, b = stack.pop()
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) > _DIRECT:
            point = int(fps[a[len(a) // 2]])
            da, db = distances(fps[a], point), distances(fps[b], point)
            radius = int(np.median(da))
            inner = da <= radius
            in_b, out_b = db <= radius + max_bits, db > radius - max_bits
            if not (in_b.all() and out_b.all()) and 0 < inner.sum() < len(a):
                stack += [(a[inner], b[in_b]), (a[~inner], b[out_b])]
                continue
        rows = max(1, _DIRECT // len(b))
        for at in range(0, len(a), rows):
            i, j = np.nonzero(np.bitwise_count(fps[a[at : at + rows], None] ^ fps[b][None, :]) <= max_bits)
            yield a[at : at + rows][i], b[j]


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]``; ``root`` names each position's
    set by its smallest position."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while (root[root] != root).any():
            root = root[root]


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (src, dst) that connect the distinct ``fp`` at most ``max_bits``
    apart: a spanning set of each component, not every pair."""
    n = distinct.count()
    levels = max(0, (max(n, 1) - 1).bit_length() - SHARD_FINGERPRINTS.bit_length() + 1)
    sample = distinct.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(TREE_SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    nodes = build_tree(sample, levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy().view(np.uint64)
            for shard, at, home in route(fps, nodes, max_bits):
                size = len(at)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(size, shard, np.int32)), pa.array(fps[at].view(np.int64)), pa.array(np.full(size, home))], ["shard", "fp", "home"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("fp", ignore_index=True)
        fps, home = shard["fp"].to_numpy(np.int64).view(np.uint64), shard["home"].to_numpy(bool)
        root = np.arange(len(fps))
        for a, b in close_pairs(fps, np.flatnonzero(home), np.arange(len(fps)), max_bits):
            root = merge(root, a, b)
        linked = root != np.arange(len(fps))
        return pd.DataFrame({"src": fps[linked].view(np.int64), "dst": fps[root[linked]].view(np.int64)})

    return distinct.select("fp").mapInArrow(deal, "shard int, fp long, home boolean").groupBy("shard").applyInPandas(link, "src long, dst long")


def simhash_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    component_id is the smallest doc_id that links of at most ``max_bits`` bits
    reach, the document's own included.  Null and empty texts and texts without
    words have fingerprint 0 and link like any other; repeated rows stay.
    """
    scratch = Scratch(documents.sparkSession, "simhash")
    docs = scratch.keep(fingerprints(documents, shingle_words))
    distinct = scratch.keep(docs.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    edges = scratch.keep(link_fingerprints(distinct, max_bits))
    part = connected_components(edges) if edges.take(1) else edges.selectExpr("src as vertex", "dst as component")
    whole = distinct.join(part.withColumnRenamed("vertex", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = whole.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = whole.join(smallest, "component").select("fp", "component_id")
    return docs.join(groups, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all its columns: that of the smallest doc_id.

    Rows are told apart by a number of their own, so of rows that share a
    doc_id one stays, and documents without one count as the last of their group.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows = Scratch(documents.sparkSession, "simhash-rows").keep(numbered)  # written, so that the numbers stay
    order = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").alias("doc_id"), "row")
    groups = simhash_groups(rows.select(order.alias("doc_id"), F.col("document.text").alias("text")), shingle_words, max_bits)
    kept = groups.filter("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
