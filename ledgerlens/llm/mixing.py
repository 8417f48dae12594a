"""Mixing sources to target weights by systematic sampling.

A source's documents lie end to end on a line, each as long as its expected
number of copies.  With one random offset per source, a document is taken once
for every whole number that falls within its stretch.  So each document is
taken its expected number of copies, rounded down or up, and a source as a
whole misses its target by less than a document or so.

Documents lie in order of size, which makes the words taken follow the target
as closely as the documents taken.  The running sum is made in two steps, over
small buckets of documents and within each, so that a source of any size is
spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_small
from ledgerlens.session import materialize

#: Weights of the sources in order, repeating; the mix's words as a share of all words; most copies of a document.
WEIGHTS, TOTAL_SHARE, MAX_COPIES = (3, 1, 2), 1.5, 2.0

#: Documents that a bucket of the running sum should hold.
BUCKET_DOCUMENTS = 20_000

#: Steps into which a copy is divided, so that sums are exact in any order.
_STEPS = 1_000_000


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: float = MAX_COPIES) -> DataFrame:
    """source, source_size and target for the sums in ``sizes`` (source, source_size).

    Sources in order of code points, null last, get the weights in turn.  They
    share the total by weight; a target above ``max_copies`` times its source
    stops there, and the rest is shared anew until none is above.  With ratio
    ``cap / weight``, the sources that stop are the first ones in that order, so
    running sums over the sources find the level at which sharing ends.
    """
    # one row per source: the only windows over a whole table here
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    s = sizes.withColumn("weight", turn).withColumn("cap", F.col("source_size") * max_copies)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    s = s.withColumn("stopped", F.sum("cap").over(order) - F.col("cap")).withColumn("open", F.sum("weight").over(every) - F.sum("weight").over(order) + F.col("weight"))
    s = s.withColumn("level", (F.sum("source_size").over(every) * total_share - F.col("stopped")) / F.col("open"))
    s = s.withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)["level"])
    return s.select("source", "source_size", F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("weight"))).alias("target"))


def systematic_copies(documents: DataFrame, group: str, expected: str, order: list[str], seed: int = 0, buckets: int = 1) -> DataFrame:
    """``documents`` with ``copies``, the times that each is taken.

    ``expected`` is a document's expected number of copies within its
    ``group``.  Ties in ``order`` may fall either way only between equal rows.
    ``buckets`` splits each size class, to bound what one task sorts.
    """
    size = F.floor(F.log2(F.greatest(F.col(order[0]), F.lit(1))) * 4).cast("int")
    d = documents.withColumn("_step", F.round(F.col(expected) * _STEPS).cast("long")).withColumn("_class", size).withColumn("_part", F.pmod(F.xxhash64(*order, F.lit(seed)), F.lit(buckets)))
    key = [group, "_class", "_part"]
    sums = d.groupBy(*key).agg(F.sum("_step").alias("_sum"))
    before = sums.withColumn("_before", F.sum("_sum").over(Window.partitionBy(group).orderBy("_class", "_part")) - F.col("_sum")).drop("_sum")
    before = before.select(*(F.col(k).alias(f"b{k}") for k in key), "_before")
    same = [F.col(k).eqNullSafe(F.col(f"b{k}")) for k in key]
    d = d.join(before, same[0] & same[1] & same[2])
    offset = F.pmod(F.xxhash64(F.coalesce(F.col(group).cast("string"), F.lit("")), F.lit(seed)), F.lit(_STEPS))
    within = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_end", F.col("_before") + offset + F.sum("_step").over(within))
    d = d.withColumn("copies", F.expr(f"_end div {_STEPS} - (_end - _step) div {_STEPS}"))
    return d.drop("_step", "_class", "_part", "_before", "_end", *(f"b{k}" for k in key))


def _mixed(documents: DataFrame, payload: list[str], seed: int) -> DataFrame:
    """The sizes, targets and copies of every document, with the columns ``payload`` as a struct ``row``."""
    row = F.struct(*(F.col(f"`{c}`") for c in payload)).alias("row")
    sized = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"), row)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n"))
    totals = materialize(totals)
    most = totals.agg(F.max("_n")).first()[0] or 0
    targets = source_targets(totals.drop("_n")).withColumnRenamed("source", "_source")
    rated = join_small(sized, targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rated = rated.withColumn("_expected", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    return systematic_copies(rated, "source", "_expected", ["size", "doc_id"], seed, 1 + most // BUCKET_DOCUMENTS)


def mix_sources(documents: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken (words) of every document.

    Null texts have size 0.  A source without words has target 0 and is not
    taken.  Repeated rows count as documents of their own; the same table and
    seed give the same mix.
    """
    mixed = _mixed(documents, ["doc_id"], seed)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document's row as often as it is taken."""
    taken = _mixed(documents, documents.columns, seed).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
