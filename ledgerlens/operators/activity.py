"""Address activity: active addresses, first-seen times, wallet-days.

All operators take DataFrames whose addresses are already normalised (see
``ledgerlens.sources``) and return DataFrames; nothing is collected.

Scale notes: every aggregation groups on an address (or address and day)
and uses Spark's partial aggregation, so a hot sender that issues a large share
of all transactions is reduced inside each map task before the shuffle.  The
daily user metrics are derived from one wallet-day aggregate over all history
instead of joining raw transactions back to themselves.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import mean_rounded, pct_ratio, wei_greater_than
from ledgerlens.functions.timeutil import day_of, ts


def active_addresses(
    transfers: DataFrame,
    since: datetime,
    until: datetime | None = None,
    min_value: int = 1,
    time_col: str = "tx_block_time",
    sender: str = "from",
    receiver: str = "to",
    value_col: str = "value",
) -> DataFrame:
    """Distinct non-NULL addresses on either side of transfers worth more than
    ``min_value`` (whole units held as digit strings) in ``[since, until]``.

    Both sides come from one scan (``explode`` of a two-element array) and the
    distinct is a partial aggregation on the address.
    """
    cond = F.col(time_col) >= ts(since)
    if until is not None:
        cond = cond & (F.col(time_col) <= ts(until))
    kept = transfers.filter(cond & wei_greater_than(F.col(f"`{value_col}`"), min_value))
    both = kept.select(F.explode(F.array(F.col(f"`{sender}`"), F.col(f"`{receiver}`"))).alias("address"))
    return both.filter(F.col("address").isNotNull()).distinct()


def first_seen_times(txs: DataFrame, sender: str = "from", time_col: str = "block_time") -> DataFrame:
    """Each sender's earliest time (NULL sender forms one group): address, first_time."""
    return txs.groupBy(F.col(f"`{sender}`").alias("address")).agg(F.min(time_col).alias("first_time"))


def first_seen_table(
    txs: DataFrame, sender: str = "from", time_col: str = "block_time", hash_col: str = "hash"
) -> DataFrame:
    """Per non-NULL sender: first_time, first_hash (smallest lowercase hash at
    the first time) and tx_count (rows).  Input rows should already be free of
    copies."""
    first = F.min(F.struct(F.col(time_col).alias("t"), F.lower(F.col(hash_col)).alias("h")))
    return (
        txs.filter(F.col(f"`{sender}`").isNotNull())
        .groupBy(F.col(f"`{sender}`").alias("address"))
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("tx_count"))
        .select("address", F.col("_f.t").alias("first_time"), F.col("_f.h").alias("first_hash"), "tx_count")
    )


def new_sender_count(txs: DataFrame, since: datetime, sender: str = "from", time_col: str = "block_time") -> DataFrame:
    """One row: the number of non-NULL senders whose first time over the given
    history is at or after ``since``.  A single aggregate replaces the
    semi-join of the window against all history."""
    firsts = first_seen_times(txs.filter(F.col(f"`{sender}`").isNotNull()), sender, time_col)
    return firsts.agg(F.count(F.when(F.col("first_time") >= ts(since), 1)).alias("new_addresses_last_24_hours"))


def daily_new_addresses(txs: DataFrame, sender: str = "from", time_col: str = "block_time") -> DataFrame:
    """Senders first seen on each UTC day (a NULL sender counts as one)."""
    return (
        first_seen_times(txs, sender, time_col)
        .groupBy(day_of("first_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_addresses"))
    )


def wallet_days(
    txs: DataFrame,
    start: datetime,
    end: datetime,
    end_inclusive: bool = True,
    sender: str = "from",
    time_col: str = "block_time",
    gas_col: str = "gas_used",
) -> DataFrame:
    """One aggregate over all history at (sender, day) grain.

    Columns: address (NULL kept), day, day_first (earliest time that day),
    n (rows inside the activity range), gas (their gas, NULL skipped), day_rows
    and day_gas (all rows of the day and their gas), first_time (the sender's earliest time over all history, a window over
    the sender's wallet-days -- at most one row per day, so even the hottest
    sender is small here).
    """
    t = F.col(time_col)
    in_range = (t >= ts(start)) & ((t <= ts(end)) if end_inclusive else (t < ts(end)))
    wd = txs.groupBy(F.col(f"`{sender}`").alias("address"), day_of(time_col).alias("day")).agg(
        F.min(time_col).alias("day_first"),
        F.count(F.when(in_range, 1)).alias("n"),
        F.sum(F.when(in_range, F.col(gas_col))).alias("gas"),
        F.count(F.lit(1)).alias("day_rows"),
        F.sum(gas_col).alias("day_gas"),
    )
    w = Window.partitionBy("address")
    return wd.withColumn("first_time", F.min("day_first").over(w))


def wallet_day_activity(wallet_days_df: DataFrame, new_user_days: int = 7) -> DataFrame:
    """Per (day, non-NULL sender) with activity: user_type 'New User' when
    the sender's first time is within ``new_user_days`` days before the day
    (inclusive), else 'Old User'; tx_count and gas_used."""
    is_new = F.col("first_time") >= F.col("day") - F.expr(f"INTERVAL {int(new_user_days)} DAYS")
    return wallet_days_df.filter(F.col("address").isNotNull() & (F.col("n") > 0)).select(
        "day",
        "address",
        F.when(is_new, F.lit("New User")).otherwise(F.lit("Old User")).alias("user_type"),
        F.col("n").alias("tx_count"),
        F.col("gas").alias("gas_used"),
    )


def daily_metrics(wallet_days_df: DataFrame, new_user_days: int = 7, squared_counts: bool = True) -> DataFrame:
    """Per day, from wallet-day rows: senders first seen that day (the NULL
    sender included once), transactions split by user type, active senders
    and gas.

    With ``squared_counts`` a wallet-day with n rows in the activity range adds
    n times all its rows of that day, the legacy definition, which joins each
    wallet-day count to the wallet's raw transactions.  Gas is that of all rows
    of the active wallet-days.

    Everything is one aggregation keyed by day, so the first-seen counts and
    the activity share a single scan and need no join."""
    is_first_day = F.col("day") == day_of("first_time")
    active = F.col("address").isNotNull() & (F.col("n") > 0)
    is_new = F.col("first_time") >= F.col("day") - F.expr(f"INTERVAL {int(new_user_days)} DAYS")
    weight = F.col("n") * F.col("day_rows") if squared_counts else F.col("n")
    return wallet_days_df.groupBy("day").agg(
        F.count(F.when(is_first_day, 1)).alias("new_addresses"),
        F.sum(F.when(active & is_new, weight).otherwise(F.lit(0))).alias("new_user_transactions"),
        F.sum(F.when(active & ~is_new, weight).otherwise(F.lit(0))).alias("old_user_transactions"),
        F.sum(F.when(active, weight).otherwise(F.lit(0))).alias("daily_transactions"),
        F.count(F.when(active, 1)).alias("daily_active_addresses"),
        F.sum(F.when(active, F.col("day_gas"))).alias("daily_gas_used"),
    )


def daily_transactions_by_user_type(wallet_days_df: DataFrame, new_user_days: int = 7, squared_counts: bool = True) -> DataFrame:
    """Per day with activity: new-user, old-user and total transactions, weighted as in ``daily_metrics``."""
    return daily_metrics(wallet_days_df, new_user_days, squared_counts).filter("daily_active_addresses > 0").select(
        "day", "new_user_transactions", "old_user_transactions", "daily_transactions"
    )


def daily_active_addresses(txs: DataFrame, sender: str = "from", time_col: str = "block_time") -> DataFrame:
    """Distinct non-NULL senders per UTC day."""
    return (
        txs.filter(F.col(f"`{sender}`").isNotNull())
        .groupBy(day_of(time_col).alias("day"))
        .agg(F.count_distinct(F.col(f"`{sender}`")).alias("active_addresses"))
    )


def daily_gas(txs: DataFrame, time_col: str = "block_time", gas_col: str = "gas_used") -> DataFrame:
    """Gas per UTC day in units and divided by 1e9 and 1e18 (no gas price)."""
    return (
        txs.groupBy(day_of(time_col).alias("day"))
        .agg(F.sum(gas_col).alias("gas_used"))
        .select(
            "day",
            "gas_used",
            (F.col("gas_used") / F.lit(1e9)).alias("gas_used_gwei"),
            (F.col("gas_used") / F.lit(1e18)).alias("gas_used_eth"),
        )
    )


def moving_average(col: str, rows: int, order: Column) -> Column:
    """Mean of ``col`` over this and up to ``rows - 1`` earlier rows, rounded
    half away from zero to an integer value."""
    w = Window.orderBy(order).rowsBetween(-(rows - 1), 0)
    return mean_rounded(F.sum(col).over(w), F.count(col).over(w), 0)


def lagged_ratio(col: str, rows: int, order: Column) -> Column:
    """100 * value / value ``rows`` rows back, 2 places; NULL without a
    non-zero earlier value."""
    prev = F.lag(col, rows).over(Window.orderBy(order))
    return pct_ratio(F.col(col), prev, 2)


def growth_rate(col: str, order: Column) -> Column:
    """100 * (value - previous) / previous, 2 places; NULL without a non-zero
    previous value."""
    prev = F.lag(col, 1).over(Window.orderBy(order))
    return pct_ratio(F.col(col) - prev, prev, 2)


def series_with_windows(daily: DataFrame) -> DataFrame:
    """Apply the 7-row average, 7-row retention and growth windows to a
    daily table (at most one row per day, so the single ordered partition the
    windows need is bounded by the number of days, not by the data)."""
    order = F.col("day")
    return daily.select(
        "day",
        "new_addresses",
        moving_average("new_addresses", 7, order).alias("new_address_avg_7d"),
        "new_user_transactions",
        "old_user_transactions",
        "daily_transactions",
        "daily_active_addresses",
        "daily_gas_used",
        (F.col("daily_gas_used") / F.lit(1e9)).alias("daily_gas_used_gwei"),
        (F.col("daily_gas_used") / F.lit(1e18)).alias("daily_gas_used_eth"),
        lagged_ratio("daily_active_addresses", 7, order).alias("retention_rate_7d"),
        growth_rate("new_addresses", order).alias("daily_growth_rate"),
    )


def fill_calendar(daily: DataFrame, spark_range_start: datetime, spark_range_end: datetime) -> DataFrame:
    """Left-join a daily table onto every UTC day from start to end inclusive,
    filling missing counts with 0.  The calendar is generated with
    ``sequence`` (one row per day, 366 for a year)."""
    cal = daily.sparkSession.range(1).select(
        F.explode(
            F.sequence(ts(spark_range_start), ts(spark_range_end), F.expr("INTERVAL 1 DAY"))
        ).alias("day")
    )
    filled = cal.join(daily, "day", "left")
    # Gas stays NULL on a day whose activity rows all lack gas; days without
    # activity get 0.
    has_row = F.coalesce(F.col("daily_active_addresses"), F.lit(0)) > 0
    zero_cols = [
        "new_addresses",
        "new_user_transactions",
        "old_user_transactions",
        "daily_transactions",
        "daily_active_addresses",
        "daily_gas_used",
    ]
    return filled.select(
        "day",
        *[
            (F.when(has_row, F.col(c)).otherwise(F.lit(0).cast("bigint")) if c == "daily_gas_used" else F.coalesce(F.col(c), F.lit(0).cast("bigint"))).alias(c)
            for c in zero_cols
        ],
    )
