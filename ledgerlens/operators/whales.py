"""Large transfers and the sending wallet's running totals.

The totals need every transfer of a wallet and token over all history, but
only for the few wallets that made a large transfer.  The large transfers
are found first (a pushed-down scan of recent rows); their (wallet, token)
keys then filter history with a broadcast semi-join when the key set is
measured to be small, so history is aggregated without a shuffle of
unrelated wallets.  When the key set is large the history is aggregated
first (partial aggregation per task) and the totals are joined by key.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.timeutil import ts
from ledgerlens.operators.joins import join_small


def large_transfers(
    transfers: DataFrame, since: datetime, min_usd: float, time_col: str = "block_time", usd_col: str = "amount_usd"
) -> DataFrame:
    """Transfers at or after ``since`` worth strictly more than ``min_usd``."""
    return transfers.filter((F.col(time_col) >= ts(since)) & (F.col(usd_col) > F.lit(float(min_usd))))


def exclude_addresses(df: DataFrame, column: str, addresses: Iterable[str] | DataFrame) -> DataFrame:
    """Drop rows whose ``column`` is NULL or listed.

    A Python list becomes an ``isin`` predicate; a list held in a table (one
    column named ``address``) becomes a left anti join.
    """
    kept = df.filter(F.col(f"`{column}`").isNotNull())
    if isinstance(addresses, DataFrame):
        lst = addresses.select(F.col("address").alias("_excluded")).distinct()
        return join_small(kept, lst, F.col(f"`{column}`") == F.col("_excluded"), "left_anti")
    values = [a.lower() if a.startswith("0x") else a for a in addresses]
    return kept.filter(~F.col(f"`{column}`").isin(values))


def wallet_token_totals(
    transfers: DataFrame,
    cutoff: datetime,
    wallet: Column,
    token: Column,
    time_col: str = "block_time",
    usd_col: str = "amount_usd",
) -> DataFrame:
    """USD sent per (wallet, token): before_balance (rows before ``cutoff``) and
    total (all rows); NULL amounts skipped, empty sums 0."""
    usd = F.coalesce(F.col(usd_col), F.lit(0.0))
    return transfers.groupBy(wallet.alias("wallet_address"), token.alias("token")).agg(
        F.sum(F.when(F.col(time_col) < ts(cutoff), usd).otherwise(F.lit(0.0))).alias("before_balance"),
        F.sum(usd).alias("total"),
    )
