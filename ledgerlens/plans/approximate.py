"""Approximate aggregates for dashboards over very large histories.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna based ``percentile_approx``; both are mergeable
partial aggregates, so memory per group stays fixed however many rows a
group (a hot chain-day or token) holds.  Heavy hitters are found with exact
partial-aggregated counts, which are cheap at (chain, sender) grain.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ZERO_ADDRESS
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, day_of, month_of, to_utc, ts
from ledgerlens.session import prepare
from ledgerlens.sources.tables import load

#: Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
#: Binary logarithm of a sketch's places where there is one sketch per token (error about 0.8%).
SKETCH_BITS = 14
#: Accuracy of the quantile sketches (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_daily_active_addresses(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct senders per chain and UTC day over all history."""
    prepare(spark)
    txs = load(spark, data_dir, "evm_transactions", to_utc(as_of), ["blockchain", "from", "block_time"])
    return (
        txs.filter(F.col("from").isNotNull())
        .groupBy("blockchain", day_of("block_time").alias("day"))
        .agg(F.approx_count_distinct("from", DISTINCT_RSD).cast("double").alias("active_addresses_est"))
    )


def approx_transfer_usd_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of transfer USD value per
    chain and symbol over the last ``days`` days."""
    prepare(spark)
    as_of = to_utc(as_of)
    recent = (F.col("block_time") >= ts(as_of - timedelta(days=days))) & F.col("amount_usd").isNotNull()
    tt = load(spark, data_dir, "evm_token_transfers", as_of, ["blockchain", "tx_hash", "evt_index", "block_time", "symbol", "amount_usd"],
              dedupe=True, where=recent)
    q = F.percentile_approx("amount_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = tt.groupBy("blockchain", "symbol").agg(F.count(F.lit(1)).alias("transfers"), q.alias("_q"))
    return out.select(
        "blockchain", "symbol", "transfers", F.col("_q")[0].alias("p50_usd"), F.col("_q")[1].alias("p90_usd"),
        F.col("_q")[2].alias("p99_usd"),
    )


def approx_top_senders(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30, share: float = 0.01
) -> DataFrame:
    """Senders with more than ``share`` of their chain's transactions over the
    last ``days`` days.  Counts per (chain, sender) are partial-aggregated in
    each task, and the per-chain totals are a second tiny aggregate."""
    prepare(spark)
    as_of = to_utc(as_of)
    txs = load(spark, data_dir, "evm_transactions", as_of, ["blockchain", "from", "block_time"])
    txs = txs.filter((F.col("block_time") >= ts(as_of - timedelta(days=days))) & F.col("from").isNotNull())
    per = txs.groupBy("blockchain", F.col("from").alias("address")).agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("blockchain").agg(F.sum("n").alias("_chain_n"))
    hits = per.join(totals, "blockchain").filter(F.col("n") > F.col("_chain_n") * F.lit(float(share)))
    return hits.select("blockchain", "address", F.col("n").cast("double").alias("transactions_est"))


def approx_token_holder_counts(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct receivers per token (zero address excluded).

    The sketch of a token with few receivers stays small, and most have few."""
    prepare(spark)
    e = load(spark, data_dir, "erc20_transfers", to_utc(as_of), ["blockchain", "contract_address", "to"])
    e = e.filter(F.col("to").isNotNull() & (F.col("to") != F.lit(ZERO_ADDRESS)))
    return e.groupBy("blockchain", "contract_address").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("to", F.lit(SKETCH_BITS))).cast("double").alias("receivers_est")
    )


def approx_gas_price_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Approximate daily gas price percentiles (gwei) per chain."""
    prepare(spark)
    as_of = to_utc(as_of)
    g = load(spark, data_dir, "gas_fees", as_of, dedupe=True)
    g = g.filter(F.col("block_time") >= ts(as_of - timedelta(days=days)))
    q = F.percentile_approx("gas_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = g.groupBy("blockchain", day_of("block_time").alias("day")).agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
    return out.select(
        "blockchain", "day", "transactions", *[(F.col("_q")[i] / F.lit(1e9)).alias(n) for i, n in enumerate(["p50_gwei", "p90_gwei", "p99_gwei"])]
    )


def approx_new_addresses_by_month(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct and first-time senders per chain and month."""
    prepare(spark)
    txs = load(spark, data_dir, "evm_transactions", to_utc(as_of), ["blockchain", "from", "block_time"])
    txs = txs.filter(F.col("from").isNotNull())
    active = txs.groupBy("blockchain", month_of("block_time").alias("month")).agg(
        F.approx_count_distinct("from", DISTINCT_RSD).cast("double").alias("senders_est")
    )
    new = (
        txs.groupBy("blockchain", "from").agg(F.min("block_time").alias("first_time"))
        .groupBy("blockchain", month_of("first_time").alias("month"))
        .agg(F.count(F.lit(1)).cast("double").alias("new_senders_est"))
    )
    out = active.join(new, ["blockchain", "month"], "left")
    return out.select("blockchain", "month", "senders_est", F.coalesce("new_senders_est", F.lit(0.0)).alias("new_senders_est"))
