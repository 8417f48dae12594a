"""Token jobs: holder balances, holder counts, top holders, market-cap
ranking, hourly OHLC prices, daily supply history, deployer timelines and a
new-launch monitor.

Scale notes: balances group on (chain, token, holder), so a token that
carries a large share of all transfers is spread over its holders; the
per-token top-k uses a rank filter that Spark applies partially in each task
before the shuffle; the launch monitor reduces the transfer table to the
(measured, small) set of new tokens with a checked broadcast semi-join before
aggregating.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ZERO_ADDRESS, wei_to_double
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, day_of, month_of, to_utc, ts
from ledgerlens.operators import tokens as tok
from ledgerlens.operators.joins import join_small
from ledgerlens.session import prepare
from ledgerlens.sources.tables import load


def holder_legs(erc20: DataFrame) -> DataFrame:
    """A row for each holder that a transfer with a value credits (``to``) or
    debits (``from``); the zero address is not a holder.  Both sides come from
    one scan via ``explode``."""
    v = wei_to_double(F.col("value"))
    legs = erc20.filter(v.isNotNull()).select(
        "blockchain",
        "contract_address",
        F.explode(
            F.array(
                F.struct(F.col("to").alias("holder"), v.alias("amount"), F.lit(1).alias("inn"), F.lit(0).alias("out")),
                F.struct(F.col("from").alias("holder"), (-v).alias("amount"), F.lit(0).alias("inn"), F.lit(1).alias("out")),
            )
        ).alias("leg"),
    )
    return legs.select("blockchain", "contract_address", "leg.*").filter(
        F.col("holder").isNotNull() & (F.col("holder") != F.lit(ZERO_ADDRESS))
    )


def holder_balances(erc20: DataFrame) -> DataFrame:
    """Net balance per (chain, token, holder) from transfer rows with a value."""
    return holder_legs(erc20).groupBy("blockchain", "contract_address", "holder").agg(
        F.sum("amount").alias("balance"),
        F.sum("inn").cast("bigint").alias("transfers_in"),
        F.sum("out").cast("bigint").alias("transfers_out"),
    )


def _erc20(spark, data_dir, as_of, cols=None):
    cols = cols or ["blockchain", "contract_address", "from", "to", "value"]
    return load(spark, data_dir, "erc20_transfers", as_of, cols, dedupe=True)


def token_holder_balances(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Net raw balance of every holder of every token."""
    prepare(spark)
    return holder_balances(_erc20(spark, data_dir, to_utc(as_of)))


def token_holder_counts(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Holders with a positive and with a negative balance per token."""
    prepare(spark)
    erc20 = _erc20(spark, data_dir, to_utc(as_of))
    bal = holder_balances(erc20).groupBy("blockchain", "contract_address").agg(
        F.count(F.when(F.col("balance") > 0, 1)).alias("holders"),
        F.count(F.when(F.col("balance") < 0, 1)).alias("negative_holders"),
    )
    tokens = erc20.groupBy("blockchain", "contract_address").agg(
        F.count(wei_to_double(F.col("value"))).alias("transfers")
    )
    out = tokens.join(bal, ["blockchain", "contract_address"], "left")
    return out.select(
        "blockchain",
        "contract_address",
        F.coalesce("holders", F.lit(0).cast("bigint")).alias("holders"),
        F.coalesce("negative_holders", F.lit(0).cast("bigint")).alias("negative_holders"),
        "transfers",
    )


def top_token_holders(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` largest positive holders of each token and their share of
    all positive balances."""
    prepare(spark)
    bal = holder_balances(_erc20(spark, data_dir, to_utc(as_of))).filter(F.col("balance") > 0)
    key = ["blockchain", "contract_address"]
    w = Window.partitionBy(*key).orderBy(F.col("balance").desc(), F.col("holder").asc())
    top = bal.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    totals = bal.groupBy(*key).agg(F.sum("balance").alias("_pos"))
    return top.join(totals, key).select(
        *key,
        F.col("rank").cast("int").alias("rank"),
        "holder",
        "balance",
        (F.col("balance") * F.lit(100.0) / F.col("_pos")).alias("share_pct"),
    )


def token_holder_concentration(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """How concentrated each token's positive balances are: holders, the
    Herfindahl-Hirschman index of holder shares (sum of squared shares: 1
    when one wallet holds everything, 1/holders when all hold the same), the
    percentage held by the ``k`` largest holders and by the largest one.

    Every figure but the top-``k`` share is a plain per-token aggregate with
    partial aggregation; the top-``k`` share sums a rank-filtered window that
    Spark limits inside each task before the shuffle, so a token held by a
    large share of all wallets is never gathered into one task."""
    prepare(spark)
    bal = holder_balances(_erc20(spark, data_dir, to_utc(as_of))).filter(F.col("balance") > 0)
    key = ["blockchain", "contract_address"]
    stats = bal.groupBy(*key).agg(
        F.count(F.lit(1)).alias("holders"),
        F.sum("balance").alias("_total"),
        F.sum(F.col("balance") * F.col("balance")).alias("_squares"),
        F.max("balance").alias("_largest"),
    )
    w = Window.partitionBy(*key).orderBy(F.col("balance").desc(), F.col("holder").asc())
    top = bal.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    top = top.groupBy(*key).agg(F.sum("balance").alias("_top"))
    total = F.col("_total")
    return stats.join(top, key).select(
        *key,
        "holders",
        (F.col("_squares") / (total * total)).alias("hhi"),
        (F.col("_top") * F.lit(100.0) / total).alias("top_share_pct"),
        (F.col("_largest") * F.lit(100.0) / total).alias("largest_share_pct"),
    )


def token_market_cap_ranking(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The ``k`` tokens with the largest market cap from latest prices,
    net supply and decimals (18 when unknown); ties to the smaller address."""
    prepare(spark)
    as_of = to_utc(as_of)
    latest = load(spark, data_dir, "latest_prices", as_of, ["contract_address", "price", "minute", "symbol"], dedupe=True)
    price = tok.latest_price_per_token(latest)
    supply = tok.token_supply(tok.mint_burn_deltas(_erc20(spark, data_dir, as_of, ["contract_address", "from", "to", "value"])))
    meta = load(spark, data_dir, "token_metadata", None, ["contract_address", "decimals"]).groupBy("contract_address").agg(
        F.min("decimals").alias("decimals")
    )
    rows = price.join(supply, "contract_address", "inner").join(meta, "contract_address", "left")
    rows = rows.withColumn("decimals_used", F.coalesce(F.col("decimals"), F.lit(18)).cast("int"))
    rows = rows.withColumn("market_cap_usd", tok.valuation(F.col("price"), F.col("total_supply"), F.col("decimals_used")))
    top = rows.orderBy(F.col("market_cap_usd").desc(), F.col("contract_address").asc()).limit(k)
    w = Window.orderBy(F.col("market_cap_usd").desc(), F.col("contract_address").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "contract_address",
        "symbol",
        "price",
        "total_supply",
        "decimals_used",
        "market_cap_usd",
    )


def token_price_ohlc_hourly(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Hourly open, high, low and close price per token (open takes the lowest
    and close the highest price when a minute has several)."""
    prepare(spark)
    m = load(spark, data_dir, "minute_prices", to_utc(as_of), ["contract_address", "blockchain", "minute", "price"])
    out = m.groupBy("contract_address", "blockchain", F.date_trunc("hour", "minute").alias("hour")).agg(
        F.min(F.struct("minute", "price")).alias("_o"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(F.struct("minute", "price")).alias("_c"),
        F.count(F.lit(1)).alias("samples"),
    )
    return out.select(
        "contract_address", "blockchain", "hour", F.col("_o.price").alias("open"), "high", "low",
        F.col("_c.price").alias("close"), "samples",
    )


def token_supply_history_daily(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per token and UTC day with mints or burns: minted, burned and the
    cumulative net supply at the end of the day (chains together)."""
    prepare(spark)
    erc20 = _erc20(spark, data_dir, to_utc(as_of), ["contract_address", "from", "to", "value", "evt_block_time"])
    v = wei_to_double(F.col("value"))
    is_mint = F.col("from") == F.lit(ZERO_ADDRESS)
    is_burn = F.col("to") == F.lit(ZERO_ADDRESS)
    daily = erc20.filter(is_mint | is_burn).groupBy("contract_address", day_of("evt_block_time").alias("day")).agg(
        F.coalesce(F.sum(F.when(is_mint, v)), F.lit(0.0)).alias("minted"),
        F.coalesce(F.sum(F.when(is_burn, v)), F.lit(0.0)).alias("burned"),
    )
    w = Window.partitionBy("contract_address").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("supply", F.sum(F.col("minted") - F.col("burned")).over(w))


def deployer_activity_timeline(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Contracts deployed per deployer, chain and month, and how many of them
    have token metadata on the same chain."""
    prepare(spark)
    cc = load(spark, data_dir, "contract_creations", to_utc(as_of), ["blockchain", "address", "from", "block_time", "tx_hash"], dedupe=True)
    listed = (
        load(spark, data_dir, "token_metadata", None, ["blockchain", "contract_address"])
        .select("blockchain", F.col("contract_address").alias("address"), F.lit(True).alias("_listed"))
        .distinct()
    )
    rows = cc.join(listed, ["blockchain", "address"], "left")
    return rows.groupBy(F.col("from").alias("deployer"), "blockchain", month_of("block_time").alias("month")).agg(
        F.count_distinct("address").alias("contracts"),
        F.count_distinct(F.when(F.col("_listed"), F.col("address"))).alias("tokens"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
    )


def new_token_launch_monitor(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = 24
) -> DataFrame:
    """Tokens created in the last ``hours`` with their transfers so far,
    minted amount, distinct receivers, deployer and symbol."""
    prepare(spark)
    as_of = to_utc(as_of)
    recent = load(spark, data_dir, "contract_creations", as_of, ["blockchain", "address", "from", "block_time", "tx_hash"],
                  dedupe=True, where=F.col("block_time") >= ts(as_of - timedelta(hours=hours)))
    tokens = recent.groupBy("blockchain", F.col("address").alias("token_address")).agg(
        F.min(F.struct("block_time", "tx_hash", "from")).alias("_c")
    ).select("blockchain", "token_address", F.col("_c.from").alias("deployer"), F.col("_c.block_time").alias("created_at"))
    erc20 = _erc20(spark, data_dir, as_of).withColumnRenamed("contract_address", "token_address")
    mine = join_small(erc20, tokens.select("blockchain", "token_address"), ["blockchain", "token_address"], "left_semi")
    v = wei_to_double(F.col("value"))
    activity = mine.groupBy("blockchain", "token_address").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(F.when(F.col("from") == F.lit(ZERO_ADDRESS), v)).alias("minted"),
        F.count_distinct(F.when(F.col("to") != F.lit(ZERO_ADDRESS), F.col("to"))).alias("distinct_receivers"),
    )
    symbols = load(spark, data_dir, "token_metadata", None, ["blockchain", "contract_address", "symbol"]).groupBy(
        "blockchain", F.col("contract_address").alias("token_address")
    ).agg(F.min("symbol").alias("symbol"))
    out = tokens.join(activity, ["blockchain", "token_address"], "left").join(symbols, ["blockchain", "token_address"], "left")
    return out.select(
        "blockchain",
        "token_address",
        "deployer",
        "created_at",
        "symbol",
        F.coalesce("transfers", F.lit(0).cast("bigint")).alias("transfers"),
        F.coalesce("minted", F.lit(0.0)).alias("minted"),
        F.coalesce("distinct_receivers", F.lit(0).cast("bigint")).alias("distinct_receivers"),
    )


def latest_price_snapshot(minute: DataFrame) -> DataFrame:
    """Latest price per (token, chain): the latest minute, the higher price on
    ties, with that row's symbol."""
    best = F.max(F.struct("minute", "price", "symbol"))
    return minute.groupBy("contract_address", "blockchain").agg(best.alias("_b")).select(
        "contract_address", "blockchain", F.col("_b.symbol").alias("symbol"), F.col("_b.price").alias("price"),
        F.col("_b.minute").alias("minute"),
    )
