"""Groups of documents whose word n-grams overlap, found by a rare-first prefix join.

A document is the set of its distinct five-word shingles; two documents link
when their sets' Jaccard similarity reaches a threshold.  Documents of equal
sets collapse first, so thousands of copies cost one row.  Each set is ordered
by how often its shingles occur in the corpus, rarest first.  Two similar sets
must then share a shingle within their first few, so only these prefixes are
joined.  Before a pair is verified, three filters bound what it can share:

* length: the smaller set has to be large enough;
* position: where the shared shingle stands says how many can still follow;
* suffix: shingles are dealt to classes by their hash, and no class can hold
  more common shingles than the smaller of its two counts.

A passage or a near copy that stands in very many documents would give as many
pairs as the square of their number.  So each bucket first proposes its
smallest row as partner of all others.  Most near copies are linked by that,
and only documents of the same bucket that are still in different groups are
paired with each other.  Every pair is verified once, and no link between two
groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch
from ledgerlens.llm.textscan import SEPARATORS, Rolling, TextBlock, mix, pieces
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.joins import join_small

#: Words of a shingle, and the similarity in percent from which documents link.
SHINGLE_WORDS, MIN_PERCENT = 5, 80

#: Buckets that count how often shingles occur, and how many of them are added up together. The counts only order the sets.
FREQUENCY_BUCKETS, TOGETHER = 1 << 22, 1 << 16

#: Classes of the suffix filter.
CLASSES = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.ones(256, bool)
_WORD[list(SEPARATORS)] = False
_SIGNATURE = ["high", "low"]


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle, repeats included, and the text each belongs to."""
    block = TextBlock(texts)
    block.data = _LOWER[block.data]
    a, b = block.runs(_WORD[block.data])
    first = np.searchsorted(a, block.offsets)
    n_words = np.diff(first)
    n = np.where(n_words > 0, np.maximum(n_words - words + 1, 1), 0)
    text = np.repeat(np.arange(len(block)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[text]
    return Rolling(block.rolling().of(a, b)).of(start, np.minimum(start + words, first[text + 1])), text


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - FREQUENCY_BUCKETS.bit_length())).astype(np.int64)


def shingle_frequencies(documents: DataFrame, words: int = SHINGLE_WORDS) -> np.ndarray:
    """How often the shingles of each bucket occur in the corpus, in quarters of a doubling.

    Tasks count all buckets and pass them on in compressed parts, which are
    added up one by one; a few kilobytes for each part reach Spark's driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for piece in pieces(batches):
            np.add.at(n, _bucket(_shingles(piece.column("text"), words)[0]), 1)
        yield from parts(enumerate(n.reshape(-1, TOGETHER)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(decompress(n), np.int64)
        yield from parts(total.items())

    def parts(counts: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = [(part, compress(n.tobytes(), 1)) for part, n in counts]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows])], ["part", "n"])

    schema = "part int, n binary"
    rows = documents.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    total = np.zeros((FREQUENCY_BUCKETS // TOGETHER, TOGETHER), np.int64)
    for part, n in rows:
        total[part] = np.frombuffer(decompress(n), np.int64)
    return np.rint(4 * np.log2(1.0 + total.ravel())).astype(np.uint8)


def _distinct(texts: pa.Array, words: int, frequencies: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, rarest first if frequencies are given, the texts, and where each text's shingles begin."""
    hashes, text = _shingles(texts, words)
    order = np.lexsort((hashes, text) if frequencies is None else (hashes, frequencies[_bucket(hashes)], text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, text, np.searchsorted(text, np.arange(len(texts) + 1))


def _signatures(hashes: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    """128 bits in two halves, which are equal for equal sets, whatever their order."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(mix(hashes ^ np.uint64(salt))), dtype=np.uint64)])[ends] for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return [pa.array(np.diff(s).view(np.int64)) for s in sums]


def document_prefixes(documents: DataFrame, frequencies: np.ndarray, percent: int = MIN_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """What is known of every document before it is compared.

    doc_id, row (a number of its own), n (size of its set), high and low (equal
    for equal sets), spread (how many shingles fall in each class) and first:
    its rarest shingles, of which a similar set holds one among its own first.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, text, ends = _distinct(piece.column("text"), words, frequencies)
            n = np.diff(ends)
            at = np.arange(len(hashes)) - ends[text]
            length = np.where(n > 0, n + (-n * percent) // 100 + 1, 0)
            spread = np.bincount(text * CLASSES + (hashes % np.uint64(CLASSES)).astype(np.int64), minlength=piece.num_rows * CLASSES)
            columns = [
                piece.column("doc_id"), piece.column("row"), pa.array(n), *_signatures(hashes, ends),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(spread) + 1, CLASSES, dtype=np.int32)), pa.array(spread.astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.array(hashes[at < length[text]].view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n", *_SIGNATURE, "spread", "first"])

    numbered = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return numbered.mapInArrow(scan, f"doc_id {id_type}, row long, n long, high long, low long, spread array<int>, first array<long>")


def shingle_sets(documents: DataFrame, wanted: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """row and shingles: the whole sets of the ``wanted`` rows, found by their signatures.

    Only documents that have the id of a wanted row (first_id) are cut into
    shingles.  Where such a document is repeated, so is its row here.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, _, ends = _distinct(piece.column("text"), words)
            sets = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*_signatures(hashes, ends), sets], [*_SIGNATURE, "shingles"])

    ids = wanted.select("first_id").distinct()
    chosen = join_small(documents.select("doc_id", "text"), ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    every = chosen.select("text").mapInArrow(scan, "high long, low long, shingles array<long>")
    return join_small(every, wanted, _SIGNATURE).select("row", "shingles")


def shared_prefixes(classes: DataFrame) -> DataFrame:
    """The prefix shingles that several rows have: shingle, row, n, spread, at (its place in the set) and leader, the smallest of these rows.

    Most prefix shingles stand in one row only, so nothing but numbers is moved
    to find them; sizes and spreads follow for what is left.
    """
    same = Window.partitionBy("shingle")
    prefixes = classes.select("row", F.posexplode("first").alias("at", "shingle"))
    several = prefixes.withColumns({"leader": F.min("row").over(same), "_last": F.max("row").over(same)}).filter("leader < _last").drop("_last")
    return several.join(classes.select("row", "n", "spread"), "row")


def candidates(left: DataFrame, right: DataFrame, percent: int, also: str = "true") -> DataFrame:
    """Distinct pairs (a, b) of rows that share a prefix shingle and that no filter rules out.

    Both sides have shingle, row, n, at (the shingle's place in the set, from 0)
    and spread; ``also`` is a further condition on the two, which it names x and y.
    """
    x, y = left.alias("x"), right.alias("y")
    both = F.col("x.n") + F.col("y.n")
    enough = lambda shared: shared * (100 + percent) >= both * percent  # the least that similar sets of these sizes share
    length = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    position = enough(F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")))
    suffix = enough(F.aggregate(F.zip_with("x.spread", "y.spread", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & F.expr(also) & length & position & suffix)
    return pairs.select(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b")).distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough, as (src, dst)."""
    sets = sets.dropDuplicates(["row"])  # leaves them where the first join needs them
    joined = pairs.join(sets.toDF("a", "_x"), "a").join(sets.toDF("b", "_y"), "b")
    shared = F.size(F.array_intersect("_x", "_y"))
    return joined.filter(shared * (100 + percent) >= (F.size("_x") + F.size("_y")) * percent).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def jaccard_groups(documents: DataFrame, percent: int = MIN_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    component_id is the smallest doc_id that links of at least ``percent``
    percent reach, the document's own included.  ASCII letters are lowered.  A
    text of fewer words than a shingle is one shingle; null texts and texts
    without words have none and link with nothing.  Repeated rows stay.
    """
    scratch = Scratch(documents.sparkSession, "jaccard")
    known = scratch.keep(document_prefixes(documents, shingle_frequencies(documents, words), percent, words))
    first = F.min(F.struct("row", "n", "spread", "first")).alias("s")
    classes = scratch.keep(known.filter("n > 0").groupBy(*_SIGNATURE).agg(first, F.min("doc_id").alias("first_id")).select(*_SIGNATURE, "first_id", "s.*"))

    def links_among(pairs: DataFrame) -> DataFrame:
        rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
        wanted = scratch.keep(join_small(classes.select("row", "first_id", *_SIGNATURE), rows, "row", "left_semi"))
        sets = scratch.keep(shingle_sets(documents, wanted, words))
        links = scratch.keep(verified(pairs, sets, percent))
        scratch.drop(sets)
        return links

    members = scratch.keep(shared_prefixes(classes))
    led = scratch.keep(candidates(members.filter("row = leader"), members.filter("row != leader"), percent))
    links = links_among(led)
    grouped = members.join(_groups(links), "row", "left").withColumn("part", F.coalesce("part", "row"))
    apart = grouped.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high").select("shingle")
    open_rows = scratch.keep(grouped.filter("row != leader").join(apart, "shingle", "left_semi"))
    rest = candidates(open_rows, open_rows, percent, "x.part != y.part and x.row < y.row")
    rest = scratch.keep(rest.join(led, ["a", "b"], "left_anti"))
    if rest.take(1):
        links = links.unionByName(links_among(rest))
    for table in (members, open_rows):
        scratch.drop(table)

    whole = classes.join(_groups(links), "row", "left").select(*_SIGNATURE, "first_id", F.coalesce("part", "row").alias("part"))
    smallest = whole.groupBy("part").agg(F.min("first_id").alias("component_id"))
    found = whole.join(smallest, "part").select(*_SIGNATURE, "component_id")
    each = known.select("doc_id", F.col("n").alias("n_shingles"), *_SIGNATURE).join(found, _SIGNATURE, "left")
    return each.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _groups(links: DataFrame) -> DataFrame:
    """row and part, the smallest row that its links reach."""
    found = connected_components(links) if links.take(1) else links.toDF("vertex", "component")
    return found.toDF("row", "part")
