"""Joins whose small side is broadcast only after its size is measured.

``join_small`` measures the candidate small side in one bounded pass (at
most ``max_rows + 1`` rows are read): its row count and the bytes its values
take.  It is broadcast only when both are within bounds; otherwise the join
is left to Spark's shuffle join, where adaptive execution can still switch
strategy from measured stage sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows up to which a join side may be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000

#: Bytes of column values up to which a join side may be broadcast.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


#: Bytes a value of each fixed-width type takes; other fixed types count 8.
_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}


def _value_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(_FIXED_WIDTH.get(type(t), 8))


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows whose values take at
    most ``max_bytes`` (measured together, reading at most ``max_rows + 1``
    rows)."""
    sizes = [_value_bytes(f) for f in df.schema.fields]
    width = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    row = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(width.cast("bigint")).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """``big.join(small, on, how)`` with ``small`` broadcast when its measured
    size allows; a shuffle join otherwise."""
    right = F.broadcast(small) if is_small(small, max_rows) else small
    return big.join(right, on, how)
