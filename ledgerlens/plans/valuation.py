"""What transfers and wallets are worth, which wallets traded well, and how prices moved after large transfers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import wei_to_double
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, to_utc, ts
from ledgerlens.operators import valuation as val
from ledgerlens.operators.joins import join_small
from ledgerlens.plans.flows import labelled_addresses
from ledgerlens.plans.token_jobs import holder_legs
from ledgerlens.session import materialize, prepare
from ledgerlens.sources.tables import load

#: Decimals of a token whose metadata names none.
DEFAULT_DECIMALS = 18

#: Share of all that a wallet received of a token below which its balance is rounding.
ROUNDING = 1e-9


def token_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest decimals that each token's metadata names."""
    metadata = load(spark, data_dir, "token_metadata", None, [*val.TOKEN, "decimals"])
    return metadata.groupBy(*val.TOKEN).agg(F.min("decimals").alias("decimals")).filter("decimals is not null")


def erc20_transfer_usd_values(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every ERC-20 transfer with a value, in token units and in US dollars.

    The price is the token's latest one on that chain at or before the
    transfer; without one the transfer stays, and price, price_minute and
    amount_usd are NULL.  Units follow the smallest decimals that the token's
    metadata names, else 18.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    columns = ["blockchain", "evt_tx_hash", "evt_index", "evt_block_time", "contract_address", "from", "to"]
    transfers = load(spark, data_dir, "erc20_transfers", as_of, [*columns, "value"], where=F.col("value").isNotNull())
    prices = load(spark, data_dir, "minute_prices", as_of, [*val.TOKEN, "minute", "price"])
    valued = join_small(val.with_last_price(transfers, prices), token_decimals(spark, data_dir), val.TOKEN, "left")
    units = F.pow(F.lit(10.0), F.coalesce("decimals", F.lit(DEFAULT_DECIMALS)))
    amount = (wei_to_double("value") / units).alias("amount")
    return valued.select(*columns, amount, "price", "price_minute").withColumn("amount_usd", F.col("amount") * F.col("price"))


def wallet_realised_profit(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Profit of every wallet in every token from units it bought and sent on, first in, first out.

    Receiving tokens buys them at their value, sending sells them.  Units sent
    beyond those held have no known cost and count in sent_amount only.
    """
    valued = erc20_transfer_usd_values(spark, data_dir, as_of)
    return val.realised_profit(materialize(val.with_holdings(val.wallet_legs(valued))))


def wallet_portfolios(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """What every wallet holds over all chains, at each token's latest price.

    Balances are those that transfers leave behind.  Tokens without a price
    count as held and are worth nothing; largest_share_pct shows how much of a
    wallet's worth hangs on one token.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    transfers = load(spark, data_dir, "erc20_transfers", as_of, [*val.TOKEN, "from", "to", "value"], dedupe=True)
    held = holder_legs(transfers).groupBy(*val.TOKEN, F.col("holder").alias("address")).agg(
        F.sum("amount").alias("balance"), F.sum(F.greatest("amount", F.lit(0.0))).alias("received")
    )
    quotes = load(spark, data_dir, "latest_prices", as_of, [*val.TOKEN, "minute", "price"])
    quotes = quotes.groupBy(*val.TOKEN).agg(F.max(F.struct("minute", "price")).getField("price").alias("price"))
    quotes = quotes.join(token_decimals(spark, data_dir), val.TOKEN, "left")
    held = join_small(held.filter(F.col("balance") > F.col("received") * ROUNDING), quotes, val.TOKEN, "left")
    units = F.pow(F.lit(10.0), F.coalesce("decimals", F.lit(DEFAULT_DECIMALS)))
    wallets = held.withColumn("usd", F.col("balance") / units * F.col("price")).groupBy("address").agg(
        F.count(F.lit(1)).alias("tokens_held"), F.count(F.when(F.col("usd").isNull(), 1)).alias("unpriced_tokens"),
        F.coalesce(F.sum("usd"), F.lit(0.0)).alias("portfolio_usd"), F.max("usd").alias("largest"),
    )
    share = F.when(F.col("portfolio_usd") != 0, 100 * F.col("largest") / F.col("portfolio_usd"))
    return wallets.withColumn("largest_share_pct", share).drop("largest")


def whale_price_impact(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, min_usd: float = 1_000_000) -> DataFrame:
    """The price of a token when a transfer above ``min_usd`` happened, and its change 1 and 24 hours later.

    A change is NULL without an earlier price, and as long as its hour lies
    after ``as_of``.  Only prices of tokens with such transfers are searched.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    columns = ["blockchain", "tx_hash", "evt_index", "block_time", "contract_address", "amount_usd"]
    large = load(spark, data_dir, "evm_token_transfers", as_of, [*columns, "to"], dedupe=True, where=F.col("amount_usd") > F.lit(float(min_usd)))
    exchanges = labelled_addresses(load(spark, data_dir, "address_labels", None, ["address", "category"]), ["cex"])
    large = join_small(large, exchanges.select(F.col("address").alias("to"), F.lit(True).alias("_cex")), "to", "left")
    large = materialize(large.select(*columns, F.coalesce("_cex", F.lit(False)).alias("to_exchange")))
    moments = large.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1), F.lit(24)))).withColumn("_at", F.expr("timestampadd(HOUR, _later, block_time)"))
    prices = load(spark, data_dir, "minute_prices", as_of, [*val.TOKEN, "minute", "price"])
    prices = join_small(prices, large.select(*val.TOKEN).distinct(), val.TOKEN, "left_semi")
    priced = val.with_last_price(moments.filter(F.col("_at") <= ts(as_of)), prices, "_at")
    price = lambda later: F.max(F.when(F.col("_later") == later, F.col("price")))
    moved = priced.groupBy(*columns, "to_exchange").agg(price(0).alias("price_before"), price(1).alias("_1"), price(24).alias("_24"))
    changes = ((100 * (F.col(f"_{h}") / F.nullif("price_before", F.lit(0.0)) - 1)).alias(f"change_{h}h_pct") for h in (1, 24))
    return moved.select(*columns, "to_exchange", "price_before", *changes)
