"""Exact rank-based splits without a single-task global window.

``percent_rank().over(Window.orderBy(key))`` sends every row to one task.
The same flag is computed here by locating the boundary key instead: rows
are counted per key prefix (a grouped count, spread over the cluster), the
prefix holding the boundary position is found from the running counts of at
most ``16 ** PREFIX_CHARS`` prefixes, and only that prefix's rows are ranked.
For uniformly spread keys such as hash digests a prefix holds about
``n / 16 ** PREFIX_CHARS`` rows, so no task sees more than a sliver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Leading characters of the key that form a bucket (hex digests: 65,536 buckets).
PREFIX_CHARS = 4


def _first_position_at_or_above(n: int, fraction: float) -> int:
    """Smallest 0-based position p with p / (n - 1) >= fraction (n when none)."""
    if n <= 1:
        return n if fraction > 0 else 0
    p = max(0, min(n, math.ceil(fraction * (n - 1))))
    while p > 0 and (p - 1) / (n - 1) >= fraction:
        p -= 1
    while p < n and p / (n - 1) < fraction:
        p += 1
    return p


def flag_last_fraction(df: DataFrame, key: str, fraction: float, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's percent rank in ascending
    ``key`` order is at least ``fraction`` -- the same rows as
    ``percent_rank().over(Window.orderBy(key)) >= fraction`` for distinct
    string keys, computed without a global window."""
    n = df.count()
    p = _first_position_at_or_above(n, fraction)
    if p >= n:
        return df.withColumn(flag, F.lit(False))
    prefix = F.substring(F.col(key), 1, PREFIX_CHARS)
    buckets = df.groupBy(prefix.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per bucket, at most 16 ** PREFIX_CHARS of them.
    before = F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.withColumn("_before", F.coalesce(before, F.lit(0)))
    hit = buckets.filter((F.col("_before") <= p) & (F.col("_before") + F.col("_rows") > p)).first()
    inside = df.filter(prefix == F.lit(hit["_bucket"])).select(key)
    ranked = inside.withColumn("_pos", F.row_number().over(Window.orderBy(key)) - 1 + F.lit(hit["_before"]))
    boundary = ranked.filter(F.col("_pos") == p).first()[key]
    return df.withColumn(flag, F.col(key) >= F.lit(boundary))
