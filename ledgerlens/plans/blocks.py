"""The building blocks of the core reports, each run as a job of its own.

The daily growth table, the period totals, the whale report and the deployer
scorecard are assembled from smaller steps.  Each step here reads the tables
and returns its own result, so it can be checked, reused or scheduled alone:
a 7-row moving average, a 7-row lagged ratio and a day-over-day growth rate
over daily series; overlapping and bounded period totals in raw units; the
exclusion of listed wallets from token transfers; the per-token success
flag; and the per-deployer rollup, here over every chain at once.

Daily series hold one row per day, so the ordered windows over them run in a
partition bounded by the number of days, not by the data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.periods import BOUNDED_PERIODS, GAS_PERIODS
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, to_utc, ts
from ledgerlens.operators import activity as act
from ledgerlens.operators import series
from ledgerlens.operators import tokens as tok
from ledgerlens.operators import whales as wh
from ledgerlens.plans import reports
from ledgerlens.session import prepare
from ledgerlens.sources.tables import load


def moving_average(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base", rows: int = 7
) -> DataFrame:
    """Daily new senders over all history with their trailing ``rows``-row
    mean, rounded half away from zero: day, new_addresses, moving_average."""
    daily = reports.daily_new_addresses(spark, data_dir, as_of, chain)
    return daily.select(
        "day", "new_addresses", act.moving_average("new_addresses", rows, F.col("day")).alias("moving_average")
    )


def lagged_ratio(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base", rows: int = 7
) -> DataFrame:
    """Daily active senders as a percentage of the value ``rows`` rows
    earlier (2 places; NULL without a non-zero earlier value): day,
    active_addresses, lagged_ratio."""
    daily = reports.daily_active_addresses(spark, data_dir, as_of, chain)
    return daily.select(
        "day", "active_addresses", act.lagged_ratio("active_addresses", rows, F.col("day")).alias("lagged_ratio")
    )


def growth_rate(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base") -> DataFrame:
    """Day-over-day percentage change of daily new senders (2 places; NULL
    without a non-zero previous row): day, new_addresses, growth_rate."""
    daily = reports.daily_new_addresses(spark, data_dir, as_of, chain)
    return daily.select("day", "new_addresses", act.growth_rate("new_addresses", F.col("day")).alias("growth_rate"))


def trailing_period_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base"
) -> DataFrame:
    """Gas units on ``chain`` over the five overlapping look-backs ending at
    ``as_of``, unscaled, with the rows behind each: time_period, order_rank,
    total_gas_used, rows."""
    prepare(spark)
    as_of = to_utc(as_of)
    fees = load(spark, data_dir, "gas_fees", as_of, dedupe=True).filter(F.col("blockchain") == chain)
    totals = series.trailing_period_totals(fees, F.col("gas_used"), as_of, GAS_PERIODS)
    return totals.orderBy("order_rank").select(
        "time_period", "order_rank", F.col("total").cast("bigint").alias("total_gas_used"), "rows"
    )


def bounded_period_totals(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Solana fees in lamports over the five periods whose "Previous 24
    Hours" ends where "Last 24 Hours" starts, summed exactly: time_period,
    order_rank, total_fee_lamports, rows."""
    prepare(spark)
    as_of = to_utc(as_of)
    widest = max(p.length for p in BOUNDED_PERIODS)
    txs = load(spark, data_dir, "solana_transactions", as_of, ["block_time", "fee"], dedupe=True,
               where=F.col("block_time") >= ts(as_of - widest))
    totals = series.bounded_period_totals(txs, F.col("fee").cast("decimal(38,0)"), as_of, BOUNDED_PERIODS)
    return totals.orderBy("order_rank").select(
        "time_period", "order_rank", F.col("total").cast("decimal(38,0)").alias("total_fee_lamports"), "rows"
    )


def exclude_addresses(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    addresses=reports.DEFAULT_WHALE_EXCLUDE,
) -> DataFrame:
    """Token transfers on ``chain`` (one delivery each) whose sending wallet
    is known and not in ``addresses``: blockchain, tx_hash, evt_index,
    tx_from, symbol, amount_usd, block_time."""
    prepare(spark)
    cols = ["blockchain", "tx_hash", "evt_index", "tx_from", "symbol", "amount_usd", "block_time"]
    tt = load(spark, data_dir, "evm_token_transfers", to_utc(as_of), cols, dedupe=True, where=F.col("blockchain") == chain)
    return wh.exclude_addresses(tt.select(*cols), "tx_from", addresses)


def token_success(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    days_ago: int = 30,
    success_usd: float = 1000,
) -> DataFrame:
    """Each token created on ``chain`` in the look-back that has a latest
    price, with its peak valuation (look-back peak price times net supply
    over 10^decimals, 18 when unknown; 0 when it cannot be computed) and
    whether that reaches ``success_usd``: token_address, peak_price,
    total_supply, decimals, peak_market_cap_usd, is_successful."""
    prepare(spark)
    as_of = to_utc(as_of)
    rows = reports._clean_token_rows(spark, data_dir, as_of, chain, days_ago, as_of - timedelta(days=days_ago))
    supply = reports._supply(spark, data_dir, as_of).withColumnRenamed("contract_address", "token_address")
    rows = rows.join(supply, "token_address", "left")
    flagged = tok.token_success(rows, success_usd)
    dec = F.coalesce(F.col("decimals"), F.lit(18))
    peak_cap = F.coalesce(tok.valuation(F.col("peak_price"), F.col("total_supply"), dec), F.lit(0.0))
    return flagged.select(
        "token_address",
        "peak_price",
        "total_supply",
        F.col("decimals").cast("int").alias("decimals"),
        peak_cap.alias("peak_market_cap_usd"),
        F.col("is_successful").cast("int").alias("is_successful"),
    )


def deployer_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_ago: int = 30,
    success_usd: float = 1000,
) -> DataFrame:
    """The deployer rollup for every chain at once, one row per token:
    per chain and deployer of tokens created in the look-back that have a
    latest price -- tokens_created, average_market_cap, success_rate (share
    of the deployer's tokens whose look-back peak valuation reaches
    ``success_usd``, in percent) and last_token_date.  Supply is the net
    minted amount over all chains; decimals are the token's smallest on its
    chain, 18 when unknown."""
    prepare(spark)
    as_of = to_utc(as_of)
    since = as_of - timedelta(days=days_ago)
    key = ["blockchain", "token_address"]
    creations = load(spark, data_dir, "contract_creations", as_of, ["blockchain", "address", "from", "block_time", "tx_hash"],
                     dedupe=True, where=F.col("block_time") >= ts(since))
    first = creations.filter(F.col("blockchain").isNotNull()).groupBy(
        "blockchain", F.col("address").alias("token_address")
    ).agg(F.min(F.struct("block_time", "tx_hash", "from")).alias("_c")).select(
        *key, F.col("_c.from").alias("creator"), F.col("_c.block_time").alias("creation_time")
    )
    latest = load(spark, data_dir, "latest_prices", as_of, ["contract_address", "price", "minute", "symbol"], dedupe=True)
    price = tok.latest_price_per_token(latest).select(
        F.col("contract_address").alias("token_address"), F.col("price").alias("current_price_usd")
    )
    metadata = load(spark, data_dir, "token_metadata", None, ["contract_address", "blockchain", "decimals"], dedupe=True)
    meta = metadata.groupBy("blockchain", F.col("contract_address").alias("token_address")).agg(
        F.min("decimals").alias("decimals")
    )
    minute = load(spark, data_dir, "minute_prices", as_of, ["contract_address", "minute", "price"])
    peaks = tok.peak_price(minute, since, as_of, with_minute=False).withColumnRenamed("contract_address", "token_address")
    supply = reports._supply(spark, data_dir, as_of).withColumnRenamed("contract_address", "token_address")
    rows = (
        first.join(price, "token_address", "inner")
        .join(meta, key, "left")
        .join(peaks, "token_address", "left")
        .join(supply, "token_address", "left")
    )
    scored = tok.score_tokens(rows, success_usd)
    out = scored.groupBy("blockchain", F.col("creator").alias("deployer")).agg(
        F.count(F.lit(1)).alias("tokens_created"),
        F.avg("market_cap").alias("average_market_cap"),
        (F.avg(F.col("is_successful").cast("double")) * F.lit(100.0)).alias("success_rate"),
        F.max("creation_time").alias("last_token_date"),
    )
    return out.orderBy("blockchain", F.col("tokens_created").desc(), F.col("deployer").asc_nulls_last())
