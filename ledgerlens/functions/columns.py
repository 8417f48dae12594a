"""Column expressions shared by the operators.

All helpers build JVM-side expressions so that they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The EVM zero address: mints come from it and burns go to it.
ZERO_ADDRESS = "0x" + "0" * 40


def c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_leading_zeros(digits: Column | str) -> Column:
    """A digit string without leading zeros ("000" becomes "0")."""
    stripped = F.regexp_replace(c(digits), r"^0+", "")
    return F.when(c(digits).isNull(), None).when(stripped == "", F.lit("0")).otherwise(stripped)


def is_digits(col: Column | str) -> Column:
    return c(col).rlike(r"^[0-9]+$")


def wei_greater_than(digits: Column | str, threshold: int) -> Column:
    """Exact ``digits > threshold`` for a whole number held as a digit string.

    Values can exceed 64 bits (and even 38 decimal digits), so the comparison
    is done on the normalised text: a longer number is larger, and equal
    lengths compare lexicographically.  Non-digit text gives NULL.
    """
    if threshold < 0:
        return F.when(is_digits(digits), F.lit(True))
    norm = strip_leading_zeros(digits)
    t = str(int(threshold))
    longer = F.length(norm) > F.lit(len(t))
    same_len_greater = (F.length(norm) == F.lit(len(t))) & (norm > F.lit(t))
    return F.when(is_digits(digits), longer | same_len_greater)


def wei_to_double(digits: Column | str) -> Column:
    """A digit string read as a double (NULL when it is not a whole number)."""
    return F.when(is_digits(digits), c(digits).cast("double"))


def pct_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero.

    Integer inputs are divided as decimals, so the rounding is exact rather
    than subject to binary floating point.  NULL when the denominator is NULL
    or zero.
    """
    num = numerator.cast("decimal(20,0)") * F.lit(100)
    den = denominator.cast("decimal(20,0)")
    return F.when(den.isNotNull() & (den != 0), F.round(num / den, places).cast("double"))


def mean_rounded(total: Column, count: Column, places: int = 0) -> Column:
    """Mean of integers (sum / count) rounded half away from zero."""
    return F.when(
        count > 0, F.round(total.cast("decimal(20,0)") / count.cast("decimal(20,0)"), places).cast("double")
    )
