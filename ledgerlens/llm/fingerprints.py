"""Document fingerprints that tell how far two versions differ.

A text's paragraphs are hashed, and each digest is added to three cells of a
small table; a cell keeps the number of its digests and their exclusive or.
Subtracting the tables of two versions cancels what they share, whatever their
length.  A cell left with a single digest gives it away; taking that digest out
of its other cells frees the next, until the table is empty and every differing
paragraph is known.  If the table was too small to empty, both versions are
sketched again in a larger one.

The tables of many texts are one DataFrame with a row per cell, so adding,
subtracting and peeling are sums and exclusive ors that Spark compiles.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import Scratch
from ledgerlens.operators.joins import join_small

#: Cells of the smallest fingerprint, in three equal parts of which each digest has one cell; larger ones double it.
CELLS = 96

#: Cells by digest of the larger version, so that most tables tell two versions apart that share nothing.
CELLS_PER_DIGEST = 3.5

#: Passes over all tables, and then over those that still hold digests.
PASSES, MORE_PASSES = 15, 18

#: Times that a table which doesn't empty is made four times as large before the digests themselves are compared.
RETRIES = 3

#: Cell of a digest in one third of a table.
PLACE = "cast(pmod(xxhash64(key, third), width) + width * third as int)"

#: Columns that name a table: a row of the input, and which of its texts or comparisons.
TABLE = ["row", "kind"]

#: Documents that are put next to each other in one sort.
NEIGHBOURS = 1024

#: Marks that end a sentence in scripts other than Latin, Greek and Cyrillic, often without a space after them.
_ENDS = (
    r"\u0589\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965\u0F0D\u0F0E\u104A\u104B\u1362\u1367\u1368\u166E\u1735\u1736\u17D4\u17D5"
    r"\u1803\u1809\u1944\u1945\u1AA8-\u1AAB\u1B5A\u1B5B\u1B5E\u1B5F\u1C3B\u1C3C\u1C7E\u1C7F\u203C\u203D\u2047-\u2049\u2CF9-\u2CFB\u3002\uA4FF\uA60E\uA60F\uA6F3\uA6F7"
    r"\uA876\uA877\uA8CE\uA8CF\uA92F\uA9C8\uA9C9\uAA5D-\uAA5F\uAAF0\uAAF1\uABEB\uFE12\uFE15\uFE16\uFE52\uFE56\uFE57\uFF01\uFF0E\uFF1F\uFF61"
)

#: Where a text is cut: at line ends and after every sentence.
CUT = rf"""\n|(?<=[.!?\u2026]["')\]\u00BB\u201D\u2019]{{0,2}})\s+|(?<=[\u0589-\uFFFF&&[{_ENDS}]])\s*"""

#: Characters from which a stretch without such a place is cut by its content, and those of a piece on average and at most.
LONG, PIECE, LONGEST = 100, 64, 256


def _cut_long(part: Column) -> Column:
    """Pieces of a long stretch.

    Whether it is cut after a word (in scripts without small letters, after a
    character) depends on that word and the one before only, so an edit moves
    no cut but those next to it.  The chance grows with the word's length,
    which makes pieces equally long in all scripts.
    """

    def marked(words: Column) -> Column:
        ends = lambda w, i: F.pmod(F.xxhash64(F.get(words, i - 1), w), F.lit(PIECE)) < F.length(w)
        return F.transform(words, lambda w, i: F.when(ends(w, i), F.concat(w, F.lit("\n"))).otherwise(w))

    return F.split(F.array_join(_with(F.split(part, r"(?<=\P{Ll})"), marked), ""), rf"\n|(?<=\G.{{{LONGEST}}})")


def paragraphs(text: Column) -> Column:
    """Distinct digests of the text's sentences, and of the pieces of long ones, that are not blank."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), CUT), lambda p: F.when(F.length(p) > LONG, _cut_long(p)).otherwise(F.array(p)))
    return F.array_distinct(F.transform(F.filter(F.flatten(parts), lambda p: F.length(F.trim(p)) > 0), lambda p: F.xxhash64(p)))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def table_width(*versions: str) -> Column:
    """A third of the cells that a table of these digests has; it follows the largest version."""
    return _width_of(F.greatest(F.lit(0), *(F.size(v) for v in versions)))


def _width_of(digests: Column) -> Column:
    return (F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(digests * CELLS_PER_DIGEST / CELLS, F.lit(1.0))))) * (CELLS / 3)).cast("int")


def signed_digests(pairs: DataFrame) -> DataFrame:
    """A row for each digest of both versions: those of ``old`` count 1 and those of ``new`` -1."""
    sign = lambda digests, n: F.transform(digests, lambda key: F.struct(F.lit(n).cast("long").alias("n"), key.alias("key")))
    return pairs.select(*TABLE, "width", F.explode(F.concat(sign("old", 1), sign("new", -1))).alias("d")).select(*TABLE, "width", "d.*")


def cells(digests: DataFrame) -> DataFrame:
    """The tables of signed digests, added up cell by cell.

    ``digests`` has row and kind (which table), width (a third of its cells),
    key (the digest) and n (1, or -1 to subtract it).  A table's row is cell, n
    (count), key and check (exclusive or of the digests and of their check
    values); empty cells are left out.
    """
    thirds = digests.select(*TABLE, "width", "n", "key", F.explode(F.array(*map(F.lit, range(3)))).alias("third"))
    placed = thirds.select(*TABLE, "width", F.expr(PLACE).alias("cell"), F.lit(0).cast("long").alias("found"), "n", "key", F.xxhash64("key").alias("check"))
    return _added(placed)


def _added(entries: DataFrame) -> DataFrame:
    sums = (F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))
    return entries.groupBy(*TABLE, "width", "cell", "found").agg(*sums).filter("n != 0 or key != 0")


def peeled(table: DataFrame, passes: int = PASSES, digests: bool = True) -> DataFrame:
    """The tables after taking out every digest that a cell gives away.

    A recovered digest is a row with cell -1, the digest as found and its side
    as n; cells that stay show that a table was too small.  A digest has one cell
    in each third, so a pass over one third takes out none twice.

    Without ``digests``, those of each side are only counted: found is the side
    and n their number, negative for the second side.  A table then has two such
    rows at most, so later passes have little left to add up.
    """
    for turn in range(passes):
        third = turn % 3
        single = F.expr(f"cell div width = {third} and cell >= 0 and abs(n) = 1") & (F.xxhash64("key") == F.col("check"))
        entry = lambda cell, found, n, key, check: F.struct(cell.cast("int").alias("cell"), found.alias("found"), n.alias("n"), key.alias("key"), check.alias("check"))
        nothing = F.lit(0).cast("long")
        others = [entry(F.expr(PLACE.replace("third", str(t))), nothing, -F.col("n"), F.col("key"), F.col("check")) for t in range(3) if t != third]
        taken = F.array(entry(F.lit(-1), F.col("key" if digests else "n"), F.col("n"), nothing, nothing), *others)
        kept = F.array(entry(F.col("cell"), F.col("found"), F.col("n"), F.col("key"), F.col("check")))
        table = _added(table.select(*TABLE, "width", F.explode(F.when(single, taken).otherwise(kept)).alias("e")).select(*TABLE, "width", "e.*"))
    return table


def _counted(table: DataFrame) -> DataFrame:
    """Per table: differ, the number of digests recovered, and rest, the cells that stay."""
    rest = F.collect_list(F.when(F.col("cell") >= 0, F.struct("cell", "found", "n", "key", "check"))).alias("rest")
    return table.groupBy(*TABLE, "width").agg(F.sum(F.when(F.col("cell") < 0, F.abs("n")).otherwise(0)).alias("differ"), rest)


def count_differences(pairs: DataFrame, scratch: Scratch, pairs_of: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """row, kind and differ, the number of digests that only one of two versions has.

    ``pairs`` has row, kind, old and new (arrays of distinct digests) and width,
    and is partitioned by row, so that no pass moves anything.
    Tables that do not empty are made anew at four times the size, again and again;
    should the last size fail too, the digests themselves are compared.  Pairs
    without a difference are left out.

    ``pairs_of`` gives the pairs of a table of rows.  With it, only the few pairs
    that are made anew are moved again, instead of all.
    """
    counted = scratch.keep(_counted(peeled(cells(signed_digests(pairs)), digests=False)))
    done = [counted.filter("size(rest) = 0").select(*TABLE, "differ")]
    for _ in range(RETRIES):
        left = counted.filter("size(rest) > 0")
        more = left.repartition("row").select(*TABLE, "width", F.explode("rest").alias("e")).select(*TABLE, "width", "e.*")
        again = scratch.keep(_counted(peeled(more, MORE_PASSES, digests=False)).withColumnRenamed("differ", "later"))
        emptied = left.drop("rest").join(again.filter("size(rest) = 0").drop("rest", "width"), TABLE)
        done.append(emptied.select(*TABLE, (F.col("differ") + F.col("later")).alias("differ")))
        failed = again.filter("size(rest) > 0").select(*TABLE)
        if not failed.take(1):
            return reduce(DataFrame.unionByName, done)
        if pairs_of:
            pairs, pairs_of = pairs_of(failed.select("row").distinct()), None
        pairs = scratch.keep(pairs.join(failed, TABLE, "left_semi").withColumn("width", F.col("width") * 4)).repartition("row")
        counted = scratch.keep(_counted(peeled(cells(signed_digests(pairs)), digests=False)))
        done.append(counted.filter("size(rest) = 0").select(*TABLE, "differ"))
    compared = F.size(F.array_except("old", "new")) + F.size(F.array_except("new", "old"))
    done.append(pairs.join(counted.filter("size(rest) > 0"), TABLE, "left_semi").select(*TABLE, compared.cast("long").alias("differ")))
    return reduce(DataFrame.unionByName, done)


def fingerprint_texts(versions: DataFrame) -> DataFrame:
    """row and one text per kind: the number of its table's cells and, for each
    cell in use, its place, count, digests and check in hexadecimal.

    ``versions`` has row and the arrays of digests ``a`` and ``b``.
    """
    one = lambda kind, digests: F.struct(F.lit(kind).alias("kind"), table_width(digests).alias("width"), F.col(digests).alias("keys"))
    each = versions.select("row", "a", "b").repartition("row").select("row", F.explode(F.array(one(0, "a"), one(1, "b"))).alias("v")).select("row", "v.*")
    table = cells(each.select(*TABLE, "width", F.lit(1).cast("long").alias("n"), F.explode("keys").alias("key")))
    cell = F.concat_ws(":", F.lpad(F.hex("cell"), 6, "0"), F.hex("n"), F.hex("key"), F.hex("check"))
    text = lambda kind: F.array_join(F.sort_array(F.collect_list(F.when(F.col("kind") == kind, cell))), " ")
    return table.groupBy("row").agg(text(0).alias("_a"), text(1).alias("_b"))


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id, text and next_text, that of the next smaller doc_id; the
    smallest is followed by the largest.

    Also text_digests and next_text_digests, so that no text is cut and hashed
    again as its neighbour's; the latter are null for the first of each block.

    Documents are sorted in blocks of neighbouring ids; only the first of each
    block looks its neighbour up.
    """
    d = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_block", F.expr(f"doc_id div {NEIGHBOURS}"))
    last = d.groupBy("_block").agg(F.max("doc_id").alias("_last"))
    order = Window.orderBy("_block")
    wrapped = F.coalesce(F.lag("_last").over(order), F.max("_last").over(Window.partitionBy(F.lit(0))))
    links = last.select(F.col("_block").alias("_for"), wrapped.alias("_id"))
    heads = join_small(d.select("doc_id", F.col("text").alias("_head")), links, F.col("doc_id") == F.col("_id")).groupBy("_for").agg(F.min("_head").alias("_head"))
    before = Window.partitionBy("_block").orderBy("doc_id", "text")
    hashed = d.repartition("_block").withColumn("text_digests", paragraphs(F.col("text")))
    inner = hashed.withColumns({"next_text": F.lag("text").over(before), "next_text_digests": F.lag("text_digests").over(before)})
    joined = inner.join(heads, F.col("_block") == F.col("_for"), "left")  # the blocks stay where they are
    return joined.select("doc_id", "text", F.coalesce("next_text", "_head", F.lit("")).alias("next_text"), "text_digests", "next_text_digests")


def edit_halves(pairs: DataFrame) -> DataFrame:
    """Add n_chars and edited: the text whose last half is replaced by as many first characters of next_text."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    return pairs.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)


def compare_versions(versions: DataFrame) -> DataFrame:
    """doc_id, n_chars, edited_sha256, fingerprints and likeness of text to edited and next_text.

    Also returns the number of differing paragraphs of either comparison.  Texts
    without paragraphs have an empty table and are alike; repeated rows stay.
    Digests that ``versions`` already has are not computed again.
    """
    scratch = Scratch(versions.sparkSession, "fingerprints")
    given = lambda c: [F.col(d) for d in (f"{c}_digests",) if d in versions.columns]
    digests = (F.coalesce(*given(c), paragraphs(F.col(c))).alias(p) for c, p in (("text", "a"), ("edited", "b"), ("next_text", "c")))
    known = scratch.keep(versions.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *digests))
    pair = lambda kind, new: F.struct(F.lit(kind).alias("kind"), F.col("a").alias("old"), F.col(new).alias("new"), table_width("a", new).alias("width"))
    both = lambda rows: rows.repartition("row").select("row", F.explode(F.array(pair(0, "b"), pair(1, "c"))).alias("p")).select("row", "p.*")
    sets = known.select("row", "a", "b", "c")
    differ = count_differences(both(sets), scratch, lambda rows: both(join_small(sets, rows, "row", "left_semi"))).groupBy("row").agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col("differ")).otherwise(0)).alias(f"_{kind}") for kind in range(2))
    )
    sizes = known.select("row", "doc_id", "n_chars", "edited_sha256", *(F.size(c).alias(c) for c in "abc"))
    joined = sizes.join(differ, "row", "left").join(fingerprint_texts(known), "row", "left")

    def likeness(new: str, found: Column) -> Column:
        total = F.col("a") + F.col(new)
        return F.when(total == 0, F.lit(1.0)).otherwise((total - found) / total)

    text = lambda own, cells_in_use: F.concat_ws(" ", F.hex(_width_of(F.col(own)) * 3), cells_in_use)
    n_edited, n_other = (F.coalesce(c, F.lit(0)).cast("long") for c in ("_0", "_1"))
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", text("a", "_a").alias("fingerprint"), text("b", "_b").alias("edited_fingerprint"),
        likeness("b", n_edited).alias("near_edited"), likeness("c", n_other).alias("near_next"), n_edited.alias("n_edited"), n_other.alias("n_other"),
    )
