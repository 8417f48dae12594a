"""Graph jobs over the transfer networks: connected components, PageRank,
bounded reach from fund wallets, funding clusters and time-ordered taint.

Hubs -- addresses labelled as exchanges, bridges, DEXes, MEV bots or token
contracts -- connect unrelated wallets, so they are left out of the component
graph and never passed through by reach or taint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import wei_greater_than
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, to_utc
from ledgerlens.operators import graph
from ledgerlens.operators.joins import join_small
from ledgerlens.plans.chain_activity import first_funding
from ledgerlens.plans.flows import labelled_addresses
from ledgerlens.session import prepare
from ledgerlens.sources.tables import load

#: Label categories treated as hubs.
HUB_CATEGORIES = ("cex", "bridge", "dex", "mev_bot", "token")


def _labels(spark, data_dir):
    return load(spark, data_dir, "address_labels", None, ["address", "category"])


def _native_edges(spark, data_dir, as_of):
    nt = load(spark, data_dir, "native_transfers", as_of, ["from", "to", "value"])
    return nt.filter(F.col("from").isNotNull() & F.col("to").isNotNull() & wei_greater_than(F.col("value"), 0)).select(
        F.col("from").alias("src"), F.col("to").alias("dst")
    )


def transfer_graph_components(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Connected components of the native-transfer graph without hubs:
    address, component_id (smallest address of the component), component_size."""
    prepare(spark)
    hubs = labelled_addresses(_labels(spark, data_dir), HUB_CATEGORIES)
    e = _native_edges(spark, data_dir, to_utc(as_of)).filter(F.col("src") != F.col("dst"))
    e = join_small(e, hubs.withColumnRenamed("address", "src"), "src", "left_anti")
    e = join_small(e, hubs.withColumnRenamed("address", "dst"), "dst", "left_anti")
    labels = graph.connected_components(e)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("address"), F.col("component").alias("component_id"), "component_size"
    )


def wallet_pagerank(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, damping: float = 0.85) -> DataFrame:
    """PageRank over the directed native-transfer graph, edges weighted by
    their number of transfers."""
    prepare(spark)
    e = _native_edges(spark, data_dir, to_utc(as_of)).filter(F.col("src") != F.col("dst"))
    ranks = graph.pagerank(e.withColumn("weight", F.lit(1.0)), damping)
    return ranks.select(F.col("vertex").alias("address"), "rank")


def fund_flow_reach(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, max_hops: int = 3, seed_category: str = "fund"
) -> DataFrame:
    """Addresses reachable from labelled fund wallets within ``max_hops``
    native or token transfers: fewest hops and the number of seeds reaching
    them.  Hubs can be reached but are not passed through."""
    prepare(spark)
    as_of = to_utc(as_of)
    labels = _labels(spark, data_dir)
    seeds = labelled_addresses(labels, [seed_category]).select(F.col("address").alias("seed"))
    hubs = labelled_addresses(labels, HUB_CATEGORIES).select(F.col("address").alias("vertex"))
    tt = load(spark, data_dir, "evm_token_transfers", as_of, ["from", "to"])  # repeats add no edge
    tok_edges = tt.filter(F.col("from").isNotNull() & F.col("to").isNotNull()).select(F.col("from").alias("src"), F.col("to").alias("dst"))
    edges = _native_edges(spark, data_dir, as_of).unionByName(tok_edges)
    visited = graph.bounded_reach(seeds, edges, hubs, max_hops)
    reached = visited.filter(F.col("hops") >= 1).join(seeds.withColumnRenamed("seed", "vertex"), "vertex", "left_anti")
    return reached.groupBy(F.col("vertex").alias("address")).agg(
        F.min("hops").cast("int").alias("hops"), F.count_distinct("seed").alias("seeds")
    )


def funding_clusters(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, min_size: int = 5) -> DataFrame:
    """Funders that were the first funder of at least ``min_size`` wallets
    (hub funders left out): wallets, first and last funding time, span."""
    prepare(spark)
    nt = load(spark, data_dir, "native_transfers", to_utc(as_of), ["tx_hash", "trace_index", "tx_block_time", "from", "to", "value"])
    firsts = first_funding(nt)
    hubs = labelled_addresses(_labels(spark, data_dir), HUB_CATEGORIES).withColumnRenamed("address", "funder")
    firsts = join_small(firsts.filter(F.col("funder").isNotNull()), hubs, "funder", "left_anti")
    out = firsts.groupBy("funder").agg(
        F.count(F.lit(1)).alias("wallets"),
        F.min("first_funded_at").alias("first_funded"),
        F.max("first_funded_at").alias("last_funded"),
    )
    span = (F.unix_micros("last_funded") - F.unix_micros("first_funded")) / F.lit(3_600_000_000.0)
    return out.filter(F.col("wallets") >= min_size).withColumn("span_hours", span)


def token_flow_fixpoint_taint(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, seed_category: str = "sybil_suspect"
) -> DataFrame:
    """Addresses tainted by token transfers from flagged wallets, in time
    order, until nothing changes: earliest taint time and the sender that
    passed it (smallest on ties)."""
    prepare(spark)
    as_of = to_utc(as_of)
    labels = _labels(spark, data_dir)
    seeds = labelled_addresses(labels, [seed_category]).select(F.col("address").alias("seed"))
    hubs = labelled_addresses(labels, HUB_CATEGORIES).select(F.col("address").alias("vertex"))
    tt = load(spark, data_dir, "evm_token_transfers", as_of, ["from", "to", "block_time"])  # repeats change no time
    transfers = tt.filter(F.col("from").isNotNull() & F.col("to").isNotNull()).select(
        F.col("from").alias("src"), F.col("to").alias("dst"), F.col("block_time").alias("t")
    )
    taint = graph.time_respecting_taint(seeds, transfers, hubs)
    tainted = taint.filter(~F.col("is_seed")).select("vertex", "tainted_at")
    state = taint.select(F.col("vertex").alias("src"), F.col("tainted_at").alias("src_at"), F.col("is_seed").alias("src_seed"))
    via = (
        transfers.join(tainted.withColumnRenamed("vertex", "dst"), "dst")
        .filter(F.col("t") == F.col("tainted_at"))
        .join(state, "src")
        .filter(F.col("src_seed") | (F.col("src_at") <= F.col("t")))
        .groupBy(F.col("dst").alias("address"))
        .agg(F.min("src").alias("via"))
    )
    return tainted.withColumnRenamed("vertex", "address").join(via, "address", "left").select("address", "tainted_at", "via")
