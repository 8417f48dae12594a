"""The ten core reports and their corrected variants, as complete jobs.

Each job takes ``(spark, data_dir, **options)``, reads the Parquet tables in
``data_dir``, and returns the report DataFrame without running it.  Every
job takes an explicit ``as_of`` (UTC) instead of reading the clock; rows
timed after ``as_of`` are ignored, so a past run can be replayed exactly.
Defaults keep the legacy report definitions, quirks included; the documented
corrections are separate jobs or keyword options.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.periods import BOUNDED_PERIODS, GAS_PERIODS
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, day_of, month_of, to_utc, ts, utc_midnight
from ledgerlens.operators import activity as act
from ledgerlens.operators import tokens as tok
from ledgerlens.operators import whales as wh
from ledgerlens.operators.series import period_totals
from ledgerlens.session import prepare
from ledgerlens.operators.joins import join_small
from ledgerlens.sources.tables import TABLES, drop_copies, load

#: The wallets the large-transfer report leaves out by default (one real
#: address; the other two entries are placeholders kept for compatibility).
DEFAULT_WHALE_EXCLUDE = ("0x3304e22ddaa22bcdc5fca2269b418046ae7b566a", "address2", "address3")


# --- address activity -------------------------------------------------------


def active_address_count(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = 24, min_value: int = 1
) -> DataFrame:
    """Distinct addresses that sent or received a native transfer worth more
    than ``min_value`` wei in the ``hours`` up to ``as_of`` (one row)."""
    return active_addresses(spark, data_dir, as_of, None, min_value, hours).agg(
        F.count(F.lit(1)).alias("total_active_users")
    )


def active_addresses(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    since: datetime | None = None,
    min_value: int = 1,
    hours: int = 24,
) -> DataFrame:
    """The distinct lowercase addresses behind ``active_address_count``."""
    prepare(spark)
    as_of = to_utc(as_of)
    since = to_utc(since) if since is not None else as_of - timedelta(hours=hours)
    transfers = load(spark, data_dir, "native_transfers", as_of, ["from", "to", "tx_block_time", "value"], since=since)
    return act.active_addresses(transfers, since, as_of, min_value)


def _evm_txs(spark: SparkSession, data_dir: str, as_of: datetime, chain: str | None, columns: list[str], dedupe: bool):
    cols = list(dict.fromkeys(columns + (["blockchain"] if chain is not None else [])))
    where = (F.col("blockchain") == chain) if chain is not None else None
    return load(spark, data_dir, "evm_transactions", as_of, cols, dedupe=dedupe, where=where)


def new_address_count(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = 24, chain: str = "base"
) -> DataFrame:
    """Senders on ``chain`` whose first transaction ever is in the last
    ``hours`` before ``as_of`` (one row)."""
    prepare(spark)
    as_of = to_utc(as_of)
    txs = _evm_txs(spark, data_dir, as_of, chain, ["from", "block_time"], dedupe=False)
    return act.new_sender_count(txs, as_of - timedelta(hours=hours))


def first_seen(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base") -> DataFrame:
    """Each sender's first transaction on ``chain``: first_time, first_hash and
    tx_count (copies of a row counted once)."""
    prepare(spark)
    txs = _evm_txs(spark, data_dir, to_utc(as_of), chain, ["hash", "from", "block_time"], dedupe=True)
    return act.first_seen_table(txs)


def daily_new_addresses(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base"
) -> DataFrame:
    """Senders first seen on each UTC day over all history (NULL sender once)."""
    prepare(spark)
    txs = _evm_txs(spark, data_dir, to_utc(as_of), chain, ["from", "block_time"], dedupe=False)
    return act.daily_new_addresses(txs)


def wallet_day_activity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    start: datetime | None = None,
    end: datetime | None = None,
    new_user_days: int = 7,
) -> DataFrame:
    """Per sender and day in [start, end]: tx_count, gas and whether the
    wallet was new that day."""
    prepare(spark)
    as_of = to_utc(as_of)
    today = utc_midnight(as_of)
    start = to_utc(start) if start is not None else today - timedelta(days=365)
    end = to_utc(end) if end is not None else today - timedelta(days=1)
    txs = _evm_txs(spark, data_dir, as_of, chain, ["from", "block_time", "gas_used"], dedupe=False)
    wd = act.wallet_days(txs, start, end)
    return act.wallet_day_activity(wd, new_user_days)


def daily_transactions_by_user_type(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base", new_user_days: int = 7
) -> DataFrame:
    """Per day of the last year up to yesterday's midnight: transactions of
    new and old users and their total (weighted as in the daily table)."""
    prepare(spark)
    as_of = to_utc(as_of)
    today = utc_midnight(as_of)
    txs = _evm_txs(spark, data_dir, as_of, chain, ["from", "block_time", "gas_used"], dedupe=False)
    wd = act.wallet_days(txs, today - timedelta(days=365), today - timedelta(days=1))
    return act.daily_transactions_by_user_type(wd, new_user_days)


def daily_active_addresses(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base"
) -> DataFrame:
    """Distinct senders per UTC day on ``chain``."""
    prepare(spark)
    txs = _evm_txs(spark, data_dir, to_utc(as_of), chain, ["from", "block_time"], dedupe=False)
    return act.daily_active_addresses(txs)


def daily_gas(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base") -> DataFrame:
    """Gas per UTC day on ``chain`` (copies of a transaction once)."""
    prepare(spark)
    txs = _evm_txs(spark, data_dir, to_utc(as_of), chain, ["block_time", "gas_used"], dedupe=True)
    return act.daily_gas(txs)


def daily_user_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    days: int = 365,
    new_user_days: int = 7,
    true_counts: bool = False,
    full_last_day: bool = False,
    fill_days: bool = False,
) -> DataFrame:
    """The daily growth table over the last year, newest first.

    new addresses (first-seen over all history), their 7-row mean, new-user
    and old-user transactions, active senders, gas, 7-row retention and daily
    growth.  Defaults keep the legacy definition: the count of each
    wallet-day is multiplied by all of the wallet's rows that day, the activity range ends at yesterday's midnight
    instant, and only days with both new addresses and activity appear.
    ``true_counts``, ``full_last_day`` and ``fill_days`` switch each of those
    off.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    today = utc_midnight(as_of)
    start = today - timedelta(days=days)
    end = today if full_last_day else today - timedelta(days=1)
    txs = _evm_txs(spark, data_dir, as_of, chain, ["from", "block_time", "gas_used"], dedupe=False)
    wd = act.wallet_days(txs, start, end, end_inclusive=not full_last_day)
    last_day = today - timedelta(days=1)
    # New addresses and activity come from the same wallet-day rows in one
    # aggregation: a single scan and no join between the two.
    daily = act.daily_metrics(wd, new_user_days, squared_counts=not true_counts)
    daily = daily.filter((F.col("day") >= ts(start)) & (F.col("day") <= ts(last_day)))
    if fill_days:
        daily = act.fill_calendar(daily, start, last_day)
    else:
        daily = daily.filter((F.col("new_addresses") > 0) & (F.col("daily_active_addresses") > 0))
    return act.series_with_windows(daily).orderBy(F.col("day").desc())


def daily_user_metrics_true_counts(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Daily user metrics with each transaction counted once."""
    return daily_user_metrics(spark, data_dir, true_counts=True, **kw)


def daily_user_metrics_full_last_day(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Daily user metrics whose last day covers all of yesterday."""
    return daily_user_metrics(spark, data_dir, full_last_day=True, **kw)


def daily_user_metrics_filled_days(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Daily user metrics over every calendar day, so 7-day windows span days."""
    return daily_user_metrics(spark, data_dir, fill_days=True, **kw)


def monthly_new_addresses(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base", days: int = 365
) -> DataFrame:
    """New senders per calendar month for days in the last ``days`` days up to
    yesterday (edge months partial)."""
    prepare(spark)
    as_of = to_utc(as_of)
    today = utc_midnight(as_of)
    txs = _evm_txs(spark, data_dir, as_of, chain, ["from", "block_time"], dedupe=False)
    daily = act.daily_new_addresses(txs).filter(
        (F.col("day") >= ts(today - timedelta(days=days))) & (F.col("day") <= ts(today - timedelta(days=1)))
    )
    return (
        daily.groupBy(month_of("day").alias("month"))
        .agg(F.sum("new_addresses").cast("bigint").alias("monthly_new_users"))
        .orderBy("month")
    )


# --- gas and fees by period -------------------------------------------------


def _gas_fees(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    # gas_fees rows carry no copy key, so copies are whole-row equal.
    return load(spark, data_dir, "gas_fees", as_of, dedupe=True, since=as_of - max(p.length for p in GAS_PERIODS))


def gas_by_period(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    disjoint_previous: bool = False,
) -> DataFrame:
    """Gas units / 1e18 on ``chain`` over five trailing periods.  By default
    "Previous 24 Hours" spans the last 48 hours (the legacy definition);
    ``disjoint_previous`` bounds it to the 24 hours before the last 24."""
    prepare(spark)
    as_of = to_utc(as_of)
    fees = _gas_fees(spark, data_dir, as_of).filter(F.col("blockchain") == chain)
    periods = BOUNDED_PERIODS if disjoint_previous else GAS_PERIODS
    totals = period_totals(fees, F.col("gas_used"), as_of, periods)
    return totals.orderBy("order_rank").select(
        "time_period", (F.col("total") / F.lit(1e18)).alias("total_gas_used_eth")
    )


def gas_by_period_disjoint(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Gas by period with a bounded "Previous 24 Hours"."""
    return gas_by_period(spark, data_dir, disjoint_previous=True, **kw)


def gas_by_period_all_chains(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The five trailing gas totals for every chain in one aggregation."""
    prepare(spark)
    as_of = to_utc(as_of)
    fees = _gas_fees(spark, data_dir, as_of).filter(F.col("blockchain").isNotNull())
    totals = period_totals(fees, F.col("gas_used"), as_of, GAS_PERIODS, group_cols=["blockchain"])
    return totals.orderBy("blockchain", "order_rank").select(
        "blockchain", "time_period", "order_rank", (F.col("total") / F.lit(1e18)).alias("total_gas_used_eth")
    )


def fees_by_period(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Solana fees in SOL over five periods (bounded previous 24 hours),
    rounded once to 2 places.  Fees are summed as exact decimals."""
    prepare(spark)
    as_of = to_utc(as_of)
    widest = max(p.length for p in BOUNDED_PERIODS)
    txs = load(spark, data_dir, "solana_transactions", as_of, ["block_time", "fee"], dedupe=True, since=as_of - widest)
    totals = period_totals(txs, F.col("fee").cast("decimal(38,0)"), as_of, BOUNDED_PERIODS)
    # whole hundredths of a SOL first: dividing would round to a few places itself
    sol = F.round(F.col("total"), -7).cast("double") / F.lit(1e9)
    return totals.orderBy("order_rank").select("time_period", sol.alias("total_fees_sol"))


# --- large transfers --------------------------------------------------------


def _token_transfers(spark: SparkSession, data_dir: str, as_of: datetime, chain: str | None, columns: list[str]):
    where = (F.col("blockchain") == chain) if chain is not None else None
    return load(spark, data_dir, "evm_token_transfers", as_of, list(dict.fromkeys(columns + ["blockchain"])), dedupe=True, where=where)


def whale_transfers_with_balances(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    min_usd: float = 1_000_000,
    exclude=DEFAULT_WHALE_EXCLUDE,
    by_token_address: bool = False,
) -> DataFrame:
    """Transfers above ``min_usd`` since yesterday's midnight on ``chain``,
    with the sending wallet's USD sent in that token before today and overall
    (minus this transfer).  The wallet is the transaction's sender; the token
    is the symbol, or the contract address with ``by_token_address``.

    Deliveries of one transfer share its time, amount, wallet and token, so
    both the large-transfer filter (pushed into the scan) and the semi-join of
    history to the whales' (wallet, token) keys run before copies are removed;
    only the rows that remain are de-duplicated and aggregated.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    today = utc_midnight(as_of)
    spec = TABLES["evm_token_transfers"]
    cols = ["blockchain", "tx_hash", "evt_index", "tx_from", "tx_to", "symbol", "contract_address", "amount_usd",
            "block_time", "ingested_at"]
    raw = load(spark, data_dir, "evm_token_transfers", as_of, cols).filter(F.col("blockchain") == chain)
    raw = raw.withColumn("wallet_address", F.col("tx_from"))
    raw = raw.withColumn("token_key", F.col("contract_address") if by_token_address else F.col("symbol"))
    big = wh.large_transfers(raw, today - timedelta(days=1), min_usd)
    big = wh.exclude_addresses(big, "wallet_address", exclude).filter(F.col("token_key").isNotNull())
    big = drop_copies(big, spec)
    keys = ["wallet_address", "token_key"]
    history = drop_copies(join_small(raw, big.select(*keys).distinct(), keys, "left_semi"), spec)
    usd = F.coalesce(F.col("amount_usd"), F.lit(0.0))
    totals = history.groupBy(*keys).agg(
        F.sum(F.when(F.col("block_time") < ts(today), usd).otherwise(F.lit(0.0))).alias("before_balance"),
        F.sum(usd).alias("_total"),
    )
    joined = big.join(totals, keys, "inner")
    cols_out = [
        F.col("tx_hash").alias("transaction_hash"),
        "wallet_address",
        F.col("tx_to").alias("destination_address"),
        F.col("amount_usd").alias("transaction_amount_usd"),
    ]
    if by_token_address:
        cols_out += [F.col("contract_address").alias("token_address"), F.col("symbol").alias("token")]
    else:
        cols_out += [F.col("symbol").alias("token")]
    cols_out += [
        "before_balance",
        (F.col("_total") - F.col("amount_usd")).alias("after_balance"),
        F.col("block_time").alias("datetime"),
    ]
    return joined.orderBy(
        F.col("amount_usd").desc(), F.col("block_time").desc(), F.col("tx_hash"), F.col("evt_index")
    ).select(*cols_out)


def large_transfers(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base", min_usd: float = 1_000_000
) -> DataFrame:
    """EVM token transfers on ``chain`` above ``min_usd`` since yesterday's
    midnight (one delivery per transfer, the earliest)."""
    prepare(spark)
    as_of = to_utc(as_of)
    since = utc_midnight(as_of) - timedelta(days=1)
    cond = (F.col("blockchain") == chain) & (F.col("block_time") >= ts(since)) & (F.col("amount_usd") > F.lit(float(min_usd)))
    return load(spark, data_dir, "evm_token_transfers", as_of, None, dedupe=True, where=cond)


def whale_transfers_by_token_address(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Large transfers with balances keyed by token contract, not symbol."""
    return whale_transfers_with_balances(spark, data_dir, by_token_address=True, **kw)


def wallet_token_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base", cutoff: datetime | None = None
) -> DataFrame:
    """USD sent per (wallet, symbol) on ``chain``: before ``cutoff`` (default
    today's midnight) and in total."""
    prepare(spark)
    as_of = to_utc(as_of)
    cutoff = to_utc(cutoff) if cutoff is not None else utc_midnight(as_of)
    tt = _token_transfers(spark, data_dir, as_of, chain, ["tx_hash", "evt_index", "tx_from", "symbol", "amount_usd", "block_time"])
    return wh.wallet_token_totals(tt, cutoff, F.col("tx_from"), F.col("symbol"))


def latest_whale_transfers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    min_usd: float = 1_000_000,
    limit: int = 1000,
    rolling_hours: int | None = None,
) -> DataFrame:
    """The ``limit`` most recent Solana transfers above ``min_usd`` since
    yesterday's midnight (or over a rolling window of ``rolling_hours``).
    Ties go to the smaller tx_id, then instruction_index, so the cut is
    deterministic; the top-k runs as a per-task bounded sort."""
    prepare(spark)
    as_of = to_utc(as_of)
    since = as_of - timedelta(hours=rolling_hours) if rolling_hours else utc_midnight(as_of) - timedelta(days=1)
    cols = ["tx_id", "instruction_index", "from_owner", "to_owner", "symbol", "amount_usd", "block_time"]
    raw = load(spark, data_dir, "solana_token_transfers", as_of, cols + ["ingested_at"])
    # Deliveries of one transfer share time and amount, so the filter can
    # precede the de-duplication and prune the scan.
    recent = wh.large_transfers(raw, since, min_usd)
    one = recent.groupBy("tx_id", "instruction_index").agg(
        F.min(F.struct("ingested_at", "from_owner", "to_owner", "symbol", "amount_usd", "block_time")).alias("_r")
    )
    flat = one.select("tx_id", "instruction_index", "_r.*")
    top = flat.orderBy(F.col("block_time").desc(), F.col("tx_id").asc(), F.col("instruction_index").asc()).limit(limit)
    return top.select(
        F.col("tx_id").alias("transaction_hash"),
        "from_owner",
        "to_owner",
        F.col("symbol").alias("token"),
        "amount_usd",
        "block_time",
    )


def latest_whale_transfers_rolling(spark: SparkSession, data_dir: str, rolling_hours: int = 24, **kw) -> DataFrame:
    """Latest large Solana transfers over a rolling window."""
    return latest_whale_transfers(spark, data_dir, rolling_hours=rolling_hours, **kw)


# --- tokens and deployers ---------------------------------------------------


def _supply(spark: SparkSession, data_dir: str, as_of: datetime | None, chain: str | None = None) -> DataFrame:
    cols = ["contract_address", "from", "to", "value"] + (["blockchain"] if chain else [])
    zero = F.lit(tok.ZERO_ADDRESS)
    mint_or_burn = (F.col("from") == zero) | (F.col("to") == zero)
    where = mint_or_burn & (F.col("blockchain") == chain) if chain else mint_or_burn
    erc20 = load(spark, data_dir, "erc20_transfers", as_of, cols, dedupe=True, where=where)
    return tok.token_supply(tok.mint_burn_deltas(erc20))


def mint_burn_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mint (+value) and burn (-value) row of every token, all chains."""
    prepare(spark)
    zero = F.lit(tok.ZERO_ADDRESS)
    erc20 = load(spark, data_dir, "erc20_transfers", None, ["contract_address", "from", "to", "value"],
                 where=(F.col("from") == zero) | (F.col("to") == zero))
    return tok.mint_burn_deltas(erc20)


def token_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net minted raw supply of every token over all chains and all rows."""
    prepare(spark)
    return _supply(spark, data_dir, None)


def peak_price(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days_ago: int | None = 30
) -> DataFrame:
    """Highest minute price per token in the ``days_ago`` days up to ``as_of``
    (all history when None)."""
    prepare(spark)
    as_of = to_utc(as_of)
    minute = load(spark, data_dir, "minute_prices", as_of, ["contract_address", "minute", "price"])
    since = as_of - timedelta(days=days_ago) if days_ago is not None else None
    return tok.peak_price(minute, since, as_of)


def _scorecard_inputs(spark: SparkSession, data_dir: str, as_of: datetime, chain: str):
    # Creations of the chain only; copies are removed after this filter.
    creations = load(spark, data_dir, "contract_creations", as_of, ["blockchain", "address", "from", "block_time", "tx_hash"],
                     dedupe=True, where=F.col("blockchain") == chain)
    metadata = load(spark, data_dir, "token_metadata", None, ["contract_address", "blockchain", "decimals"], dedupe=True)
    latest = load(spark, data_dir, "latest_prices", as_of, ["contract_address", "price", "minute", "symbol"], dedupe=True)
    minute = load(spark, data_dir, "minute_prices", as_of, ["contract_address", "minute", "price"])
    return creations, metadata, latest, minute


def token_price_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, chain: str = "base", days_ago: int = 30
) -> DataFrame:
    """Each token creation on ``chain`` with its latest price(s) and its peak
    minute price over the last ``days_ago`` days (NULL when unpriced)."""
    prepare(spark)
    as_of = to_utc(as_of)
    creations, _, latest, minute = _scorecard_inputs(spark, data_dir, as_of, chain)
    peaks = tok.peak_price(minute, as_of - timedelta(days=days_ago), as_of, with_minute=False)
    return tok.token_price_lookup(creations, latest, peaks, chain)


def deployer_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    days_ago: int = 30,
    success_usd: float = 1000,
    default_missing_supply: bool = False,
    all_time_peak: bool = False,
) -> DataFrame:
    """Per deployer of tokens created on ``chain`` in the last ``days_ago``
    days that have a latest price: tokens created, mean market cap, success
    rate (peak valuation at least ``success_usd``) and diagnostic means.

    Keeps the legacy multiplicities: repeated creation and price rows
    multiply a token's rows in the means and the success rate.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    since = as_of - timedelta(days=days_ago)
    creations, metadata, latest, minute = _scorecard_inputs(spark, data_dir, as_of, chain)
    peaks = tok.peak_price(minute, None if all_time_peak else since, as_of, with_minute=False)
    prices = latest.select(F.col("contract_address").alias("token_address"), F.col("price").alias("current_price_usd")).join(
        peaks.select(F.col("contract_address").alias("token_address"), "peak_price"), "token_address", "left"
    )
    supply = _supply(spark, data_dir, as_of)
    rows = tok.token_rows(creations, chain, since, creations, prices, metadata, supply, price_required=True)
    if default_missing_supply:
        rows = rows.withColumn("total_supply", F.coalesce(F.col("total_supply"), F.lit(tok.DEFAULT_SUPPLY)))
    return tok.deployer_rollup(tok.score_tokens(rows, success_usd))


def deployer_scorecard_default_supply(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Scorecard where tokens without mint or burn rows get 1e18 raw units."""
    return deployer_scorecard(spark, data_dir, default_missing_supply=True, **kw)


def deployer_scorecard_all_time_peak(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Scorecard whose success test uses the all-time peak price."""
    return deployer_scorecard(spark, data_dir, all_time_peak=True, **kw)


def deployer_scorecard_strict(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    days_ago: int = 30,
    success_usd: float = 69000,
) -> DataFrame:
    """The earlier scorecard: every recent token, prices only when both a
    latest and a peak price exist, missing price, supply or decimals value a
    token at 0, success at ``success_usd``; no diagnostic means."""
    prepare(spark)
    as_of = to_utc(as_of)
    since = as_of - timedelta(days=days_ago)
    creations, metadata, latest, minute = _scorecard_inputs(spark, data_dir, as_of, chain)
    peaks = tok.peak_price(minute, since, as_of, with_minute=False)
    prices = latest.select(F.col("contract_address").alias("token_address"), F.col("price").alias("current_price_usd")).join(
        peaks.select(F.col("contract_address").alias("token_address"), "peak_price"), "token_address", "inner"
    )
    supply = _supply(spark, data_dir, as_of)
    rows = tok.token_rows(creations, chain, since, creations, prices, metadata, supply, price_required=False)
    return tok.deployer_rollup(tok.score_tokens(rows, success_usd, raw_decimals=True), diagnostics=False)


def _clean_token_rows(spark: SparkSession, data_dir: str, as_of: datetime, chain: str, days_ago: int, peak_since):
    """One row per token created on ``chain`` in the look-back with a latest
    price: earliest creation, latest price, smallest non-NULL decimals and
    supply over all chains (``supply_chain`` narrows it)."""
    since = as_of - timedelta(days=days_ago)
    creations, metadata, latest, minute = _scorecard_inputs(spark, data_dir, as_of, chain)
    recent = creations.filter((F.col("blockchain") == chain) & (F.col("block_time") >= ts(since)))
    first = recent.groupBy(F.col("address").alias("token_address")).agg(
        F.min(F.struct("block_time", "tx_hash", "from")).alias("_c")
    ).select("token_address", F.col("_c.from").alias("creator"), F.col("_c.block_time").alias("creation_time"))
    price = tok.latest_price_per_token(latest).select(
        F.col("contract_address").alias("token_address"), F.col("price").alias("current_price_usd")
    )
    meta = (
        metadata.filter(F.col("blockchain") == chain)
        .groupBy(F.col("contract_address").alias("token_address"))
        .agg(F.min("decimals").alias("decimals"))
    )
    peaks = tok.peak_price(minute, peak_since, as_of, with_minute=False).select(F.col("contract_address").alias("token_address"), "peak_price")
    rows = first.join(price, "token_address", "inner").join(meta, "token_address", "left").join(peaks, "token_address", "left")
    return rows


def deployer_scorecard_clean_inputs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    days_ago: int = 30,
    success_usd: float = 1000,
) -> DataFrame:
    """Scorecard with exactly one row per token (earliest creation, latest
    price, one metadata row, supply from the chain's own transfers), so
    repeated inputs no longer weigh the means."""
    prepare(spark)
    as_of = to_utc(as_of)
    rows = _clean_token_rows(spark, data_dir, as_of, chain, days_ago, as_of - timedelta(days=days_ago))
    supply = _supply(spark, data_dir, as_of, chain=chain).withColumnRenamed("contract_address", "token_address")
    rows = rows.join(supply, "token_address", "left")
    return tok.deployer_rollup(tok.score_tokens(rows, success_usd), per_token_rate=True)


def token_market_cap(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    days_ago: int = 30,
    success_usd: float = 1000,
) -> DataFrame:
    """Market cap and success flag of each token created on ``chain`` in the
    look-back that has a latest price (one row per token)."""
    prepare(spark)
    as_of = to_utc(as_of)
    rows = _clean_token_rows(spark, data_dir, as_of, chain, days_ago, as_of - timedelta(days=days_ago))
    supply = _supply(spark, data_dir, as_of).withColumnRenamed("contract_address", "token_address")
    scored = tok.score_tokens(rows.join(supply, "token_address", "left"), success_usd)
    return scored.select(
        "token_address",
        F.col("creator").alias("deployer"),
        "current_price_usd",
        "total_supply",
        F.col("decimals").cast("int").alias("decimals"),
        F.col("market_cap").alias("market_cap_usd"),
        F.col("is_successful").cast("int").alias("is_successful"),
    )
