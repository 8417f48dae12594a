"""Chain activity jobs beyond the core reports: per-chain daily activity,
cohorts, wallet lifecycle, reactivations, transaction mix, failures, gas
profiles and spenders, first funders and Solana daily figures.

Scale notes: everything is a grouped aggregation keyed by (chain, day),
(chain, sender) or similar, with map-side partial aggregation, so a hot
sender never reaches one task whole.  Per-sender "previous row" logic is
reduced to two aggregates instead of a window over every row of a sender.
Top-k per chain uses ``row_number`` with a rank filter, which Spark turns into
a partial per-task group limit below the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import strip_leading_zeros, wei_greater_than
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, day_of, month_of, to_utc, ts
from ledgerlens.operators.joins import join_small
from ledgerlens.operators.series import with_previous_number
from ledgerlens.session import prepare
from ledgerlens.sources.tables import load

#: Category of senders without an address label.
UNLABELLED = "unlabelled"


def _txs(spark, data_dir, as_of, columns, dedupe=True, chain=None, since=None):
    """Transactions up to ``as_of``; chain and start filters are applied before
    copies are removed, so they reach the scan."""
    cols = list(dict.fromkeys(columns + ["blockchain"]))
    where = F.lit(True)
    if chain is not None:
        where = where & (F.col("blockchain") == chain)
    return load(spark, data_dir, "evm_transactions", as_of, cols, dedupe=dedupe, where=where, since=since)


def multichain_daily_activity(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per chain and UTC day: transactions, distinct senders, senders first
    seen on that chain that day, gas and failed transactions."""
    prepare(spark)
    as_of = to_utc(as_of)
    txs = _txs(spark, data_dir, as_of, ["from", "block_time", "gas_used", "success"])
    daily = txs.groupBy("blockchain", day_of("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("from").alias("active_addresses"),
        F.sum("gas_used").alias("gas_used"),
        F.count(F.when(~F.col("success"), 1)).alias("failed_transactions"),
    )
    new = (
        txs.filter(F.col("from").isNotNull())
        .groupBy("blockchain", "from")
        .agg(F.min("block_time").alias("first_time"))
        .groupBy("blockchain", day_of("first_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_addresses"))
    )
    out = daily.join(new, ["blockchain", "day"], "left")
    return out.select(
        "blockchain",
        "day",
        "transactions",
        "active_addresses",
        F.coalesce("new_addresses", F.lit(0).cast("bigint")).alias("new_addresses"),
        "gas_used",
        "failed_transactions",
    )


def cohort_retention_weekly(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base"
) -> DataFrame:
    """Senders grouped by the (Monday-based) week of their first transaction;
    for each later week, how many of them were active."""
    prepare(spark)
    txs = _txs(spark, data_dir, to_utc(as_of), ["from", "block_time"], dedupe=False, chain=chain)
    return _retention(_sender_weeks(txs), [])


def _sender_weeks(txs: DataFrame) -> DataFrame:
    """One row per (sender, Monday-based week it sent in), with the sender's
    first week and the whole weeks since it.  The window runs over one
    sender's weeks, so its size is bounded by the calendar, not the data."""
    weeks = (
        txs.filter(F.col("from").isNotNull())
        .select(F.col("from").alias("address"), F.to_date(F.date_trunc("week", "block_time")).alias("week"))
        .distinct()
    )
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("address")))
    return weeks.withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))


def _retention(weeks: DataFrame, group_cols: list[str]) -> DataFrame:
    keys = [*group_cols, "cohort_week"]
    active = weeks.groupBy(*keys, "week_offset").agg(F.count(F.lit(1)).alias("active_senders"))
    sizes = active.filter(F.col("week_offset") == 0).select(*keys, F.col("active_senders").alias("cohort_size"))
    return active.join(sizes, keys).select(
        *keys,
        "week_offset",
        "cohort_size",
        "active_senders",
        (F.col("active_senders") * F.lit(100.0) / F.col("cohort_size")).alias("retention_pct"),
    )


def wallet_retention_by_label(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base"
) -> DataFrame:
    """Weekly cohort retention split by the senders' address-label category
    on ``chain`` (trimmed, lowercase), to compare exchanges, bots and retail
    wallets.  A sender with several categories counts in each; a sender
    without a label counts under ``unlabelled``.  Columns: category, then
    those of the weekly cohort retention."""
    prepare(spark)
    as_of = to_utc(as_of)
    txs = _txs(spark, data_dir, as_of, ["from", "block_time"], dedupe=False, chain=chain)
    labels = load(spark, data_dir, "address_labels", None, ["address", "blockchain", "category"])
    cats = (
        labels.filter(F.col("blockchain") == chain)
        .select("address", F.lower(F.trim("category")).alias("category"))
        .filter(F.col("category").isNotNull())
        .distinct()
    )
    weeks = join_small(_sender_weeks(txs), cats, "address", "left")
    weeks = weeks.withColumn("category", F.coalesce("category", F.lit(UNLABELLED)))
    return _retention(weeks, ["category"])


def wallet_lifecycle_status(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base"
) -> DataFrame:
    """Every sender classified at ``as_of`` as new (first seen within 7 days),
    active (seen within 30), dormant (within 90) or churned."""
    prepare(spark)
    as_of = to_utc(as_of)
    txs = _txs(spark, data_dir, as_of, ["hash", "from", "block_time"], chain=chain)
    per = txs.filter(F.col("from").isNotNull()).groupBy(F.col("from").alias("address")).agg(
        F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time"), F.count(F.lit(1)).alias("tx_count")
    )
    status = (
        F.when(F.col("first_time") >= ts(as_of - timedelta(days=7)), "new")
        .when(F.col("last_time") >= ts(as_of - timedelta(days=30)), "active")
        .when(F.col("last_time") >= ts(as_of - timedelta(days=90)), "dormant")
        .otherwise("churned")
    )
    return per.withColumn("status", status)


def dormant_wallet_reactivations(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    recent_days: int = 7,
    gap_days: int = 90,
) -> DataFrame:
    """Senders active in the last ``recent_days`` after a silence of at least
    ``gap_days``.

    Only a sender's earliest recent row can follow a long silence (every later
    recent row follows a recent row), and its previous row is the sender's
    latest row before the recent window; so two aggregates per sender replace
    ordering all of a sender's rows.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    start = ts(as_of - timedelta(days=recent_days))
    txs = _txs(spark, data_dir, as_of, ["from", "block_time"], dedupe=False, chain=chain)
    per = txs.filter(F.col("from").isNotNull()).groupBy(F.col("from").alias("address")).agg(
        F.min(F.when(F.col("block_time") >= start, F.col("block_time"))).alias("reactivated_at"),
        F.max(F.when(F.col("block_time") < start, F.col("block_time"))).alias("previous_time"),
    )
    gap_s = F.unix_micros("reactivated_at") - F.unix_micros("previous_time")
    return per.filter(
        F.col("reactivated_at").isNotNull()
        & F.col("previous_time").isNotNull()
        & (gap_s >= F.lit(gap_days * 86400 * 1_000_000))
    ).select("address", "reactivated_at", "previous_time", F.floor(gap_s / F.lit(86400 * 1_000_000)).cast("int").alias("gap_days"))


def transaction_type_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Daily mix of plain sends, contract calls and contract creations per chain."""
    prepare(spark)
    as_of = to_utc(as_of)
    txs = _txs(spark, data_dir, as_of, ["to", "method_id", "block_time"], since=as_of - timedelta(days=days))
    kind = F.when(F.col("to").isNull(), "creation").when(F.col("method_id").isNull(), "transfer").otherwise("call")
    counts = txs.groupBy("blockchain", day_of("block_time").alias("day"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    total = F.sum("transactions").over(Window.partitionBy("blockchain", "day"))
    return counts.withColumn("share_pct", F.col("transactions") * F.lit(100.0) / total)


def failed_transaction_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Share of failed transactions per chain, day and method selector."""
    prepare(spark)
    as_of = to_utc(as_of)
    txs = _txs(spark, data_dir, as_of, ["method_id", "success", "block_time"], since=as_of - timedelta(days=days))
    method = F.coalesce(F.lower("method_id"), F.lit("none"))
    out = txs.groupBy("blockchain", day_of("block_time").alias("day"), method.alias("method")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count(F.when(~F.col("success"), 1)).alias("failed")
    )
    return out.withColumn("failure_pct", F.col("failed") * F.lit(100.0) / F.col("transactions"))


def _gas_recent(spark, data_dir, as_of, days):
    g = load(spark, data_dir, "gas_fees", as_of, dedupe=True)
    return g.filter(F.col("block_time") >= ts(as_of - timedelta(days=days)))


def hourly_gas_profile(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Gas, transactions, mean gas price and USD fees by UTC hour of day per chain."""
    prepare(spark)
    g = _gas_recent(spark, data_dir, to_utc(as_of), days)
    return g.groupBy("blockchain", F.hour("block_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("gas_used").alias("gas_used"),
        (F.avg("gas_price") / F.lit(1e9)).alias("avg_gas_price_gwei"),
        F.sum("tx_fee_usd").alias("fee_usd"),
    )


def gas_top_spenders(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30, k: int = 100
) -> DataFrame:
    """The ``k`` senders per chain that paid the most in fees (ties to the
    smaller address)."""
    prepare(spark)
    g = _gas_recent(spark, data_dir, to_utc(as_of), days).filter(F.col("tx_from").isNotNull())
    per = g.groupBy("blockchain", F.col("tx_from").alias("address")).agg(
        F.sum("tx_fee").alias("fee"), F.sum("gas_used").alias("gas_used"), F.count(F.lit(1)).alias("transactions")
    )
    w = Window.partitionBy("blockchain").orderBy(F.col("fee").desc(), F.col("address").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("blockchain", F.col("rank").cast("int").alias("rank"), "address", "fee", "gas_used", "transactions")


def first_funding(transfers: DataFrame) -> DataFrame:
    """Per recipient: the earliest incoming transfer with a positive value
    (ties to the smaller tx_hash, then trace_index): address, funder,
    first_funded_at, first_value."""
    funded = transfers.filter(F.col("to").isNotNull() & wei_greater_than(F.col("value"), 0))
    first = F.min(F.struct("tx_block_time", "tx_hash", "trace_index", "from", "value"))
    return funded.groupBy(F.col("to").alias("address")).agg(first.alias("_f")).select(
        "address",
        F.col("_f.from").alias("funder"),
        F.col("_f.tx_block_time").alias("first_funded_at"),
        strip_leading_zeros(F.col("_f.value")).alias("first_value"),
    )


def wallet_first_funder(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """For each wallet, who sent it its first native transfer, and when."""
    prepare(spark)
    nt = load(spark, data_dir, "native_transfers", to_utc(as_of), ["tx_hash", "trace_index", "tx_block_time", "from", "to", "value"])
    return first_funding(nt)


def _sol(spark, data_dir, as_of, dedupe=True):
    return load(spark, data_dir, "solana_transactions", as_of, ["id", "block_time", "signer", "fee", "success"], dedupe=dedupe)


def solana_daily_fees(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily Solana transactions, failures, fees in SOL, the lower median fee
    and distinct signers."""
    prepare(spark)
    s = _sol(spark, data_dir, to_utc(as_of))
    return s.groupBy(day_of("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(~F.col("success"), 1)).alias("failed"),
        (F.sum(F.col("fee").cast("decimal(38,0)")).cast("double") / F.lit(1e9)).alias("fee_sol"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY fee)").cast("bigint").alias("median_fee_lamports"),
        F.count_distinct("signer").alias("distinct_signers"),
    )


def solana_daily_signers(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily active and first-time Solana signers (ids are case-sensitive)."""
    prepare(spark)
    s = _sol(spark, data_dir, to_utc(as_of))
    daily = s.groupBy(day_of("block_time").alias("day")).agg(
        F.count_distinct("signer").alias("active_signers"), F.count(F.lit(1)).alias("transactions")
    )
    new = (
        s.groupBy("signer").agg(F.min("block_time").alias("first_time"))
        .groupBy(day_of("first_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_signers"))
    )
    out = daily.join(new, "day", "left")
    return out.select(
        "day", "active_signers", F.coalesce("new_signers", F.lit(0).cast("bigint")).alias("new_signers"), "transactions"
    )


def rolling_active_addresses(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Exact distinct senders over the 7 and the 30 days that end with each day, per chain.

    A sender that acts on day d is active until its next active day, or for as
    long as the window.  So each of its days adds one sender on that day and
    takes one away when that time is over, and the running sum of these changes
    is the count: no window is ever counted anew.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    senders = _txs(spark, data_dir, as_of, ["from", "block_time"], dedupe=False).filter(F.col("from").isNotNull())
    days = senders.select("blockchain", F.col("from").alias("sender"), F.to_date("block_time").alias("day")).distinct()
    days = days.withColumn("next", F.lead("day").over(Window.partitionBy("blockchain", "sender").orderBy("day")))

    def changes(window: int) -> list[Column]:
        over = F.least(F.col("next"), F.date_add("day", window))  # least skips the NULL after a sender's last day
        one = lambda day, sign: F.struct(day.alias("day"), *(F.lit(sign if w == window else 0).alias(f"_{w}") for w in (7, 30)))
        return [one(F.col("day"), 1), one(over, -1)]

    changed = days.select("blockchain", F.explode(F.array(*changes(7), *changes(30))).alias("_c")).select("blockchain", "_c.*")
    daily = changed.groupBy("blockchain", "day").agg(F.sum("_7").alias("_7"), F.sum("_30").alias("_30"))
    last = F.to_date(ts(as_of))
    calendar = days.groupBy("blockchain").agg(F.min("day").alias("first")).select("blockchain", F.explode(F.sequence("first", last)).alias("day"))
    upto = Window.partitionBy("blockchain").orderBy("day")
    full = calendar.join(daily, ["blockchain", "day"], "left")
    return full.select("blockchain", F.col("day").cast("timestamp").alias("day"), *(F.sum(F.coalesce(f"_{w}", F.lit(0))).over(upto).alias(f"active_{w}d") for w in (7, 30)))


def block_production_daily(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Blocks per chain and day: how many, how many numbers are missing, seconds and gas per block.

    A block's time is its earliest transaction's.  Missing numbers count on the
    day of the block after them, so over all days blocks and missing numbers add
    up to the range of numbers.
    """
    prepare(spark)
    txs = _txs(spark, data_dir, to_utc(as_of), ["hash", "block_number", "block_time", "gas_used"])
    blocks = txs.groupBy("blockchain", "block_number").agg(F.min("block_time").alias("time"), F.sum("gas_used").alias("gas"), F.count(F.lit(1)).alias("rows"))
    blocks = with_previous_number(blocks, ["blockchain"], "block_number").withColumn("day", day_of("time"))
    block = F.struct("block_number", F.unix_micros("time").alias("at"))
    daily = blocks.groupBy("blockchain", "day").agg(
        F.min(block).alias("first"), F.max(block).alias("last"), F.count(F.lit(1)).alias("blocks"),
        F.sum(F.coalesce(F.col("block_number") - F.col("previous") - 1, F.lit(0))).alias("skipped_blocks"),
        F.sum("rows").alias("transactions"), F.avg("gas").alias("avg_block_gas"), F.max("gas").alias("max_block_gas"),
    )
    between = F.nullif(F.col("last.block_number") - F.col("first.block_number"), F.lit(0))
    return daily.select(
        "blockchain", "day", F.col("first.block_number").alias("first_block"), F.col("last.block_number").alias("last_block"), "blocks", "skipped_blocks",
        "transactions", ((F.col("last.at") - F.col("first.at")) / 1e6 / between).alias("seconds_per_block"), "avg_block_gas", "max_block_gas",
    )


def wallet_migration_monthly(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How many wallets joined, stayed on, switched between, left and came back to the chains each month.

    A wallet's status in a month is the chain on which it sent most
    transactions, 'inactive' if it sent none but did so before, else 'new'.
    Statuses are kept for active months only: a silence adds one move when it
    begins and one when it ends, however long it lasts.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    txs = _txs(spark, data_dir, as_of, ["hash", "from", "block_time"]).filter(F.col("from").isNotNull())
    sent = txs.groupBy(F.col("from").alias("wallet"), month_of("block_time").alias("month"), "blockchain").agg((-F.count(F.lit(1))).alias("sent"))
    homes = sent.groupBy("wallet", "month").agg(F.min(F.struct("sent", "blockchain")).getField("blockchain").alias("chain"))
    months = Window.partitionBy("wallet").orderBy("month")
    following = F.add_months("month", 1).cast("timestamp")
    homes = homes.withColumn("following", following).withColumn("previous", F.lag(F.struct("following", "chain")).over(months))
    homes = homes.withColumn("next", F.lead("month").over(months))
    before = F.when(F.col("previous").isNull(), "new").when(F.col("previous.following") == F.col("month"), F.col("previous.chain")).otherwise("inactive")
    falls_silent = F.coalesce(F.col("next") > F.col("following"), F.col("following") <= ts(as_of))
    move = lambda month, old, new: F.struct(F.col(month).alias("month"), old.alias("from_status"), new.alias("to_status"))
    moves = F.array(move("month", before, F.col("chain")), F.when(falls_silent, move("following", F.col("chain"), F.lit("inactive"))))
    moved = homes.select(F.explode(moves).alias("_m")).filter("_m is not null").select("_m.*")
    return moved.groupBy("month", "from_status", "to_status").agg(F.count(F.lit(1)).alias("wallets"))


def gas_report_reconciliation(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Why the gas of the transaction feed and that of the fee feed differ, per chain and day.

    fees_gas = transactions_gas - missing_gas + changed_gas + unknown_gas +
    repeated_gas in every row.  Both feeds are grouped by transaction together,
    so no join is needed.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    row = lambda hash_col, in_txs: ["blockchain", F.col(hash_col).alias("hash"), "block_time", "gas_used", F.lit(in_txs).alias("in_txs")]
    txs = load(spark, data_dir, "evm_transactions", as_of, ["blockchain", "hash", "block_time", "gas_used"]).select(*row("hash", True))
    fees = load(spark, data_dir, "gas_fees", as_of, ["blockchain", "tx_hash", "block_time", "gas_used"]).select(*row("tx_hash", False))
    of_txs = lambda c: F.when(F.col("in_txs"), F.col(c))
    of_fees = lambda c: F.when(~F.col("in_txs"), F.col(c))
    both = txs.unionByName(fees).groupBy("blockchain", "hash").agg(
        F.max(of_txs("gas_used")).alias("sent"), F.max(of_fees("gas_used")).alias("recorded"), F.sum(of_fees("gas_used")).alias("fees"),
        F.coalesce(F.min(of_txs("block_time")), F.min("block_time")).alias("time"),
    )
    sent, recorded, fees = F.col("sent"), F.col("recorded"), F.col("fees")
    parts = {
        "transactions_gas": sent,
        "missing_gas": F.when(recorded.isNull(), sent),
        "changed_gas": recorded - sent,
        "unknown_gas": F.when(sent.isNull(), recorded),
        "repeated_gas": fees - recorded,
        "fees_gas": fees,
    }
    return both.groupBy("blockchain", day_of("time").alias("day")).agg(*(F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in parts.items()))
