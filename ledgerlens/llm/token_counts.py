"""Token counts of the documents in flat token files.

A flat token file holds token ids of fixed width one after another; the only
structure is an end-of-document id after each document, and there is no index.
Files are read in blocks of fixed size.  Each block finds its separators in one
vectorised comparison.  A document may span blocks, so a prefix scan over one
row per block carries the last separator and the number of documents forward,
which gives each block the start of its first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Tokens that are read at once.
BLOCK_TOKENS = 4 << 20


def separator_blocks(spark: SparkSession, path: str, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """file, block and ends: the positions of the separators in each block.

    Tokens after a file's last separator are a document as well; the end of
    the file counts as its separator.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.col("path").alias("file"), F.floor(F.col("length") / token_bytes).alias("tokens")).filter("tokens > 0")
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))))
    dtype = np.dtype(f"<u{token_bytes}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(row["file"])
                first = row["block"] * block_tokens
                with store.open_input_file(name) as f:
                    data = f.read_at(min(block_tokens, row["tokens"] - first) * token_bytes, first * token_bytes)
                ids = np.frombuffer(data, dtype)
                ends = first + np.flatnonzero(ids == separator)
                if first + len(ids) == row["tokens"] and ids[-1] != separator:
                    ends = np.append(ends, row["tokens"])
                yield pa.RecordBatch.from_pydict({"file": pa.array([row["file"]]), "block": pa.array([row["block"]]), "ends": pa.array([ends], pa.list_(pa.int64()))})

    return blocks.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(scan, "file string, block long, ends array<long>")


def count_tokens(spark: SparkSession, path: str, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """file, document (from 0 within its file), first_token and n_tokens, the
    separator not counted, of every document in the files under ``path``.

    Two separators in a row enclose an empty document.  Empty files have none.
    """
    blocks = materialize(separator_blocks(spark, path, separator, token_bytes, block_tokens))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = carried.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carry"))
    ends = blocks.join(carried, ["file", "block"]).select("file", "before", F.posexplode(F.arrays_zip("ends", F.concat(F.array("carry"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))).alias("previous"))).alias("k", "d"))
    return ends.select("file", (F.col("before") + F.col("k")).alias("document"), (F.col("d.previous") + 1).alias("first_token"), (F.col("d.ends") - F.col("d.previous") - 1).alias("n_tokens")).filter("n_tokens is not null")
