"""Token-flow jobs: re-delivery clean-up, exclusion lists, daily whale
volume, exchange net flows, whale profiles and a reproducible sample.

Label lists (exchanges, exclusions) are joined as the small side only after
their size is measured (``join_small``); a larger list falls back to a
shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ZERO_ADDRESS
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, day_of, to_utc
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.joins import join_small
from ledgerlens.session import materialize, prepare
from ledgerlens.sources.tables import TABLES, drop_copies, load

TRANSFER_COLUMNS = [f.name for f in TABLES["evm_token_transfers"].schema.fields]

#: Label categories whose wallets are left out of token-flow reports.
DEFAULT_EXCLUDED_CATEGORIES = ("cex", "bridge", "dex", "mev_bot")


def labelled_addresses(labels: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Distinct addresses whose category (trimmed, lowercase) is listed."""
    cats = [c.strip().lower() for c in categories]
    return labels.filter(F.lower(F.trim("category")).isin(cats)).select("address").distinct()


def dedupe_token_transfers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per transfer (chain, tx_hash, evt_index) from its earliest
    delivery, with the number of deliveries.  With ``output_dir`` the table is
    also written, partitioned by block date (a rerun replaces it)."""
    prepare(spark)
    raw = load(spark, data_dir, "evm_token_transfers", None)
    key = ["blockchain", "tx_hash", "evt_index"]
    rest = [c for c in TRANSFER_COLUMNS if c not in key]
    ordered = ["ingested_at"] + [c for c in rest if c != "ingested_at"]
    out = raw.groupBy(*key).agg(
        F.min(F.struct(*[F.col(f"`{c}`") for c in ordered])).alias("_r"), F.count(F.lit(1)).alias("deliveries")
    )
    out = out.select(*key, *[F.col("_r").getField(c).alias(c) for c in rest], "deliveries")
    out = out.select(*TRANSFER_COLUMNS, "deliveries")
    if output_dir:
        (
            out.withColumn("block_date", F.to_date("block_time"))
            .write.mode("overwrite")
            .partitionBy("block_date")
            .parquet(output_dir)
        )
    return out


def address_exclusion_filter(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = DEFAULT_EXCLUDED_CATEGORIES
) -> DataFrame:
    """Token transfers whose sending wallet is neither NULL nor labelled with
    one of ``categories``; all rows kept otherwise (copies included)."""
    prepare(spark)
    tt = load(spark, data_dir, "evm_token_transfers", None)
    labels = load(spark, data_dir, "address_labels", None, ["address", "category"])
    excluded = labelled_addresses(labels, categories).withColumnRenamed("address", "_x")
    kept = tt.filter(F.col("tx_from").isNotNull())
    return join_small(kept, excluded, F.col("tx_from") == F.col("_x"), "left_anti")


def _transfers(spark, data_dir, as_of, cols, where=None):
    return load(spark, data_dir, "evm_token_transfers", as_of, cols, dedupe=True, where=where)


def daily_whale_volume_by_token(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, min_usd: float = 1_000_000
) -> DataFrame:
    """Per chain, UTC day and symbol: count, USD volume and distinct senders of
    transfers above ``min_usd``."""
    prepare(spark)
    cols = ["blockchain", "tx_hash", "evt_index", "block_time", "tx_from", "symbol", "amount_usd"]
    big = _transfers(spark, data_dir, to_utc(as_of), cols, F.col("amount_usd") > F.lit(float(min_usd)))
    return big.groupBy("blockchain", day_of("block_time").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount_usd").alias("volume_usd"),
        F.count_distinct("tx_from").alias("distinct_senders"),
    )


def exchange_net_flows(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, category: str = "cex"
) -> DataFrame:
    """Daily USD into and out of labelled exchange wallets per chain.

    Each transfer is split into an inflow leg (its receiver) and an outflow
    leg (its sender) in one scan; the legs are joined to the exchange list."""
    prepare(spark)
    tt = _transfers(spark, data_dir, to_utc(as_of), ["blockchain", "tx_hash", "evt_index", "block_time", "from", "to", "amount_usd"])
    tt = tt.filter(F.col("amount_usd").isNotNull())
    legs = tt.select(
        "blockchain",
        day_of("block_time").alias("day"),
        F.explode(
            F.array(
                F.struct(F.col("to").alias("address"), F.col("amount_usd").alias("inflow"), F.lit(0.0).alias("outflow")),
                F.struct(F.col("from").alias("address"), F.lit(0.0).alias("inflow"), F.col("amount_usd").alias("outflow")),
            )
        ).alias("leg"),
    ).select("blockchain", "day", "leg.*")
    labels = load(spark, data_dir, "address_labels", None, ["address", "category"])
    exchanges = labelled_addresses(labels, [category])
    mine = join_small(legs, exchanges, "address", "left_semi")
    out = mine.groupBy("blockchain", "day", "address").agg(
        F.sum("inflow").alias("inflow_usd"), F.sum("outflow").alias("outflow_usd")
    )
    return out.withColumn("net_usd", F.col("inflow_usd") - F.col("outflow_usd"))


def exchange_deposit_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    category: str = "cex",
    min_share: float = 0.8,
) -> DataFrame:
    """Deposit wallets grouped by the exchange they feed.

    A wallet that is not itself labelled ``category`` is a deposit wallet of
    exchange wallet ``e`` when the USD it sent to ``e`` is at least
    ``min_share`` of the USD it received, over all token transfers up to
    ``as_of`` (``e`` being the exchange it sent the most to; ties to the
    smaller address).  One row per chain and exchange wallet with at least
    one deposit wallet: exchange_address, exchange_name (smallest label
    name), deposit_wallets, forwarded_usd (their USD sent to it) and
    deposit_inflow_usd (their USD received).

    Every step is a grouped sum keyed by wallet or (wallet, exchange), so an
    exchange receiving a large share of all transfers is reduced inside each
    task before the shuffle; the exchange list joins as a checked broadcast.
    """
    prepare(spark)
    tt = _transfers(spark, data_dir, to_utc(as_of), ["blockchain", "tx_hash", "evt_index", "from", "to", "amount_usd"])
    tt = tt.filter(
        F.col("amount_usd").isNotNull() & F.col("from").isNotNull() & F.col("to").isNotNull() & (F.col("from") != F.col("to"))
    )
    labels = load(spark, data_dir, "address_labels", None, ["address", "category", "name"])
    exchanges = labelled_addresses(labels, [category])
    inflow = join_small(
        tt.groupBy("blockchain", F.col("to").alias("address")).agg(F.sum("amount_usd").alias("inflow_usd")),
        exchanges, "address", "left_anti",
    )
    sent = join_small(tt, exchanges.withColumnRenamed("address", "to"), "to", "left_semi")
    per = sent.groupBy("blockchain", F.col("from").alias("address"), F.col("to").alias("exchange")).agg(
        F.sum("amount_usd").alias("usd")
    )
    # Largest amount first, then the smaller exchange address.
    best = per.groupBy("blockchain", "address").agg(
        F.min(F.struct((-F.col("usd")).alias("neg_usd"), F.col("exchange").alias("exchange"))).alias("_b")
    ).select("blockchain", "address", F.col("_b.exchange").alias("exchange"), (-F.col("_b.neg_usd")).alias("forwarded_usd"))
    deposits = best.join(inflow, ["blockchain", "address"]).filter(
        (F.col("inflow_usd") > 0) & (F.col("forwarded_usd") >= F.lit(float(min_share)) * F.col("inflow_usd"))
    )
    out = deposits.groupBy("blockchain", F.col("exchange").alias("exchange_address")).agg(
        F.count(F.lit(1)).alias("deposit_wallets"),
        F.sum("forwarded_usd").alias("forwarded_usd"),
        F.sum("inflow_usd").alias("deposit_inflow_usd"),
    )
    cat = category.strip().lower()
    names = labels.filter(F.lower(F.trim("category")) == F.lit(cat)).groupBy(
        F.col("address").alias("exchange_address")
    ).agg(F.min("name").alias("exchange_name"))
    return join_small(out, names, "exchange_address", "left").select(
        "blockchain", "exchange_address", "exchange_name", "deposit_wallets", "forwarded_usd", "deposit_inflow_usd"
    )


def whale_wallet_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, min_usd: float = 1_000_000
) -> DataFrame:
    """Every wallet that sent a transfer above ``min_usd``: large transfers and
    volume, total volume, distinct destinations of its large transfers, first
    transaction (any chain) and its labels.

    The whales are found first, so that only their transfers are freed of
    copies and summed."""
    prepare(spark)
    as_of = to_utc(as_of)
    large = F.col("amount_usd") > F.lit(float(min_usd))
    cols = ["blockchain", "tx_hash", "evt_index", "tx_from", "to", "amount_usd", "ingested_at"]
    tt = load(spark, data_dir, "evm_token_transfers", as_of, cols, where=F.col("tx_from").isNotNull())
    senders = tt.filter(large).select("tx_from").distinct()
    tt = drop_copies(join_small(tt, senders, "tx_from", "left_semi"), TABLES["evm_token_transfers"])
    per = tt.groupBy(F.col("tx_from").alias("address")).agg(
        F.count(F.when(large, 1)).alias("large_transfers"),
        F.sum(F.when(large, F.col("amount_usd"))).alias("large_volume_usd"),
        F.sum("amount_usd").alias("total_volume_usd"),
        F.count_distinct(F.when(large, F.col("to"))).alias("distinct_destinations"),
    )
    whales = per.filter(F.col("large_transfers") > 0)
    txs = load(spark, data_dir, "evm_transactions", as_of, ["from", "block_time"])
    firsts = join_small(txs.filter(F.col("from").isNotNull()), whales.select(F.col("address").alias("from")), "from", "left_semi")
    firsts = firsts.groupBy(F.col("from").alias("address")).agg(F.min("block_time").alias("first_seen"))
    labels = load(spark, data_dir, "address_labels", None, ["address", "category"])
    labs = labels.groupBy("address").agg(F.array_sort(F.collect_set(F.trim("category"))).alias("labels"))
    out = whales.join(firsts, "address", "left").join(labs, "address", "left")
    return out.select(
        "address", "large_transfers", "large_volume_usd", "total_volume_usd", "distinct_destinations", "first_seen",
        F.coalesce(F.col("labels"), F.array().cast("array<string>")).alias("labels"),
    )


def sample_token_transfers(
    spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 17, as_of: datetime | None = None
) -> DataFrame:
    """A reproducible uniform sample of de-duplicated token transfers at a
    fixed ``rate`` within every UTC day.

    A row is kept when a seeded hash of its transfer key falls below the rate,
    so the sample is the same on every run and every partitioning, each
    transfer is kept independently with probability ``rate`` (hence the same
    rate on every day), and no global sort or count is needed."""
    prepare(spark)
    h = F.xxhash64(F.lit(seed), "blockchain", "tx_hash", "evt_index")
    chosen = F.pmod(h, F.lit(1_000_000)) < F.lit(int(round(rate * 1_000_000)))
    tt = load(spark, data_dir, "evm_token_transfers", to_utc(as_of) if as_of else None, dedupe=True, where=chosen)
    return tt.withColumn("day", day_of("block_time"))


def dex_swap_activity_daily(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, category: str = "dex") -> DataFrame:
    """Trades, traders and dollar volume per chain, day and labelled decentralised exchange.

    A trade is a transaction sent to an exchange.  The legs of a swap carry the
    same value, so its volume is that of its largest transfer.
    """
    prepare(spark)
    columns = ["blockchain", "tx_hash", "evt_index", "block_time", "tx_from", "tx_to", "amount_usd", "ingested_at"]
    exchanges = labelled_addresses(load(spark, data_dir, "address_labels", None, ["address", "category"]), [category])
    sent = join_small(load(spark, data_dir, "evm_token_transfers", to_utc(as_of), columns), exchanges.withColumnRenamed("address", "tx_to"), "tx_to", "left_semi")
    trades = drop_copies(sent, TABLES["evm_token_transfers"]).groupBy("blockchain", "tx_hash", F.col("tx_to").alias("dex_address")).agg(
        F.min("block_time").alias("time"), F.min("tx_from").alias("trader"), F.max("amount_usd").alias("usd")
    )
    return trades.groupBy("blockchain", day_of("time").alias("day"), "dex_address").agg(
        F.count(F.lit(1)).alias("trades"), F.count_distinct("trader").alias("traders"),
        F.count(F.when(F.col("usd").isNull(), 1)).alias("unpriced_trades"), F.coalesce(F.sum("usd"), F.lit(0.0)).alias("volume_usd"),
    )


#: Label categories of addresses that many unrelated wallets deal with.
HUB_CATEGORIES = ("cex", "bridge", "dex", "mev_bot", "token")


def deposit_addresses(transfers: DataFrame, hubs: DataFrame, exchanges: DataFrame, min_share: float = 0.8) -> DataFrame:
    """address and exchange: addresses that pass on to an exchange, on the same
    day, at least ``min_share`` of all the dollars they ever received.

    What counts for a day is the smaller of the dollars received and the dollars
    sent to the exchange.  Only addresses that ever sent to an exchange are
    summed up.
    """
    day = F.to_date("block_time").alias("day")
    paid = join_small(transfers.select(F.col("from").alias("address"), F.col("to").alias("exchange"), day, "amount_usd"), exchanges.toDF("exchange"), "exchange", "left_semi")
    sent = join_small(paid, hubs, "address", "left_anti").groupBy("address", "exchange", "day").agg(F.sum("amount_usd").alias("sent"))
    received = transfers.select(F.col("to").alias("address"), day, "amount_usd")
    received = join_small(received, sent.select("address").distinct(), "address", "left_semi").groupBy("address", "day").agg(F.sum("amount_usd").alias("received"))
    passed = sent.join(received, ["address", "day"]).groupBy("address", "exchange").agg(F.sum(F.least("sent", "received")).alias("passed"))
    total = received.groupBy("address").agg(F.sum("received").alias("received"))
    return passed.join(total, "address").filter(F.col("passed") >= F.col("received") * min_share).select("address", "exchange")


def exchange_customer_clusters(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Exchange deposit addresses and the wallets that pay into them, grouped as one customer.

    One row per address: the exchanges it is a deposit address of (none for a
    wallet that only pays into one), the smallest address of its group and the
    group's size.  Labelled hubs and the zero address join no group.
    """
    prepare(spark)
    columns = ["blockchain", "tx_hash", "evt_index", "block_time", "from", "to", "amount_usd"]
    transfers = materialize(_transfers(spark, data_dir, to_utc(as_of), columns, (F.col("amount_usd") > 0) & (F.col("from") != F.col("to"))))
    labels = load(spark, data_dir, "address_labels", None, ["address", "category"])
    hubs = labelled_addresses(labels, HUB_CATEGORIES).unionByName(spark.range(1).select(F.lit(ZERO_ADDRESS).alias("address")))
    deposits = materialize(deposit_addresses(transfers, hubs, labelled_addresses(labels, ["cex"])))
    paying = join_small(transfers.select(F.col("from").alias("src"), F.col("to").alias("dst")), deposits.select(F.col("address").alias("dst")).distinct(), "dst", "left_semi")
    groups = connected_components(join_small(paying, hubs.toDF("src"), "src", "left_anti").distinct())
    exchanges = deposits.groupBy("address").agg(F.sort_array(F.collect_set("exchange")).alias("exchanges"))
    members = groups.toDF("address", "cluster_id").join(exchanges, "address", "full").withColumn("cluster_id", F.coalesce("cluster_id", "address"))
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("address", F.coalesce("exchanges", F.array().cast("array<string>")).alias("exchanges"), "cluster_id", "cluster_size")
