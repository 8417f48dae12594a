"""Incremental jobs: stored tables kept current by merging new batches, a
multi-date backfill, and the scheduled run of the ten core reports.

Every merge is an aggregation of (stored table UNION batch aggregate) by key,
so it is associative: merging day by day gives the same table as one
catch-up merge.  High-water marks make reruns and restarts idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ZERO_ADDRESS, wei_to_double
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, to_utc, ts, utc_midnight
from ledgerlens.operators import activity as act
from ledgerlens.plans import reports
from ledgerlens.plans.token_jobs import latest_price_snapshot
from ledgerlens.session import new_work_dir, path_exists, prepare
from ledgerlens.sources.store import VersionedTable
from ledgerlens.sources.tables import load

FIRST_SEEN_SCHEMA = "address string, first_time timestamp, first_hash string, tx_count bigint"


def _root(spark: SparkSession, job: str, work_dir: str | None) -> str:
    return work_dir.rstrip("/") if work_dir else new_work_dir(spark, job)


#: The resolution of the tables' times.
_TICK = timedelta(microseconds=1)
_MARK = "%Y%m%dT%H%M%S.%f"


def _mark(instant: datetime) -> str:
    """A high-water mark: the last instant whose rows are merged.  Marks sort
    as text and may stand in file names."""
    return to_utc(instant).strftime(_MARK)


def _instant(mark: str) -> datetime:
    return to_utc(datetime.strptime(mark, _MARK))


def _batch_ends(merged: datetime, as_of: datetime, days: int) -> list[datetime]:
    """Last instants of the batches after ``merged``: the ends of every
    ``days`` UTC days, then ``as_of`` itself."""
    ends = []
    end = utc_midnight(merged + _TICK) + timedelta(days=days) - _TICK
    while end < as_of:
        ends.append(end)
        end += timedelta(days=days)
    return [*ends, as_of] if merged < as_of else []


def merge_first_seen(stored: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Upsert a batch of (de-duplicated) transactions into a first-seen table:
    new senders are inserted; known ones keep the earlier first time (smaller
    hash on ties) and add the batch's rows to tx_count."""
    add = act.first_seen_table(batch_rows)
    both = stored.unionByName(add)
    return both.groupBy("address").agg(
        F.min(F.struct("first_time", "first_hash")).alias("f"), F.sum("tx_count").cast("bigint").alias("tx_count")
    ).select("address", "f.first_time", "f.first_hash", "tx_count")


def first_seen_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    split: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """A stored first-seen table built from rows before ``split`` (default
    7 days before ``as_of``), then the batch ``[split, as_of]`` merged in.
    The batch end is the high-water mark: a later run with the same ``work_dir``
    merges everything after it and up to ``as_of``, whatever its ``split``."""
    prepare(spark)
    as_of = to_utc(as_of)
    split = to_utc(split) if split is not None else as_of - timedelta(days=7)
    table = VersionedTable(spark, f"{_root(spark, 'first_seen_incremental', work_dir)}/first_seen", FIRST_SEEN_SCHEMA)

    def rows(time_filter) -> DataFrame:
        where = (F.col("blockchain") == chain) & time_filter
        return load(spark, data_dir, "evm_transactions", as_of, ["hash", "from", "block_time", "blockchain"], dedupe=True, where=where)

    if table.version == 0:
        table.commit(act.first_seen_table(rows(F.col("block_time") < ts(split))), _mark(split - _TICK))
    merged = _instant(table.high_water)
    if merged < as_of:
        table.commit(merge_first_seen(table.read(), rows(F.col("block_time") > ts(merged))), _mark(as_of))
    return table.read()


TOTALS_SCHEMA = "wallet_address string, token string, total_usd double, transfers bigint, last_time timestamp"
KEYS_SCHEMA = "blockchain string, tx_hash string, evt_index int, batch string"


def wallet_token_totals_incremental(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    work_dir: str | None = None,
    batch_days: int | None = None,
    catch_up_before: datetime | None = None,
) -> DataFrame:
    """Running USD totals per (wallet, symbol) merged from UTC-day batches of
    token transfers, each transfer counted once even if re-delivered in a
    later batch.

    Days before ``catch_up_before`` (default: the first run merges history up
    to yesterday as one catch-up batch) are merged together; later days are
    merged one batch of ``batch_days`` at a time.  A batch holds what happened
    or arrived since the last one, so transfers delivered late are merged too.
    Merged transfer keys are stored per batch, so a replayed batch or a
    re-delivery adds nothing.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    root = _root(spark, "wallet_token_totals_incremental", work_dir)
    totals = VersionedTable(spark, f"{root}/totals", TOTALS_SCHEMA)
    keys_path = f"{root}/merged_keys"
    tt = load(
        spark, data_dir, "evm_token_transfers", as_of,
        ["blockchain", "tx_hash", "evt_index", "tx_from", "symbol", "amount_usd", "block_time", "ingested_at"],
        where=F.col("blockchain") == chain,
    )
    merged_to = _instant(totals.high_water) if totals.high_water else None
    if merged_to is None:
        cut = utc_midnight(to_utc(catch_up_before) if catch_up_before else as_of) - _TICK
        ends = [cut, *_batch_ends(cut, as_of, batch_days or 1)]
    else:
        ends = _batch_ends(merged_to, as_of, batch_days or 1)
    for end in ends:
        rows = tt.filter(F.col("block_time") <= ts(end))
        if merged_to is not None:
            rows = rows.filter((F.col("block_time") > ts(merged_to)) | (F.col("ingested_at") > ts(merged_to)))
        one = rows.groupBy("blockchain", "tx_hash", "evt_index").agg(F.min(F.struct("ingested_at", "tx_from", "symbol", "amount_usd", "block_time")).alias("r"))
        one = one.select("blockchain", "tx_hash", "evt_index", "r.*")
        done = totals.high_water
        if done is not None and path_exists(spark, keys_path):
            # Only keys of committed batches count as merged; a batch that
            # stopped before its commit is redone from scratch.
            seen = spark.read.schema(KEYS_SCHEMA).parquet(keys_path).filter(F.col("batch") <= F.lit(done))
            one = one.join(seen.select("blockchain", "tx_hash", "evt_index"), ["blockchain", "tx_hash", "evt_index"], "left_anti")
        one = one.persist()
        add = one.groupBy(F.col("tx_from").alias("wallet_address"), F.col("symbol").alias("token")).agg(
            F.sum("amount_usd").alias("total_usd"), F.count(F.lit(1)).alias("transfers"), F.max("block_time").alias("last_time")
        )
        merged = totals.read().unionByName(add).groupBy("wallet_address", "token").agg(
            F.sum("total_usd").alias("total_usd"), F.sum("transfers").cast("bigint").alias("transfers"), F.max("last_time").alias("last_time")
        )
        one.select("blockchain", "tx_hash", "evt_index").write.mode("overwrite").parquet(f"{keys_path}/batch={_mark(end)}")
        totals.commit(merged, _mark(end))
        one.unpersist()
        merged_to = end
    return totals.read()


SUPPLY_SCHEMA = (
    "contract_address string, minted double, burned double, valued bigint, events bigint, last_event_time timestamp"
)


def _supply_batch(erc20: DataFrame) -> DataFrame:
    v = wei_to_double(F.col("value"))
    mint = F.col("from") == F.lit(ZERO_ADDRESS)
    burn = F.col("to") == F.lit(ZERO_ADDRESS)
    return erc20.filter(mint | burn).groupBy("contract_address").agg(
        F.coalesce(F.sum(F.when(mint, v)), F.lit(0.0)).alias("minted"),
        F.coalesce(F.sum(F.when(burn, v)), F.lit(0.0)).alias("burned"),
        F.count(v).alias("valued"),
        (F.count(F.when(mint, 1)) + F.count(F.when(burn, 1))).alias("events"),
        F.max("evt_block_time").alias("last_event_time"),
    )


def token_supply_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    batch_days: int = 1,
    work_dir: str | None = None,
    catch_up_before: datetime | None = None,
) -> DataFrame:
    """Token supply kept current by merging UTC-day batches of mint and burn
    events; a stored high-water day makes replays and restarts idempotent.
    History before ``catch_up_before`` (default: before the ``as_of`` day) is
    merged as one catch-up batch on the first run."""
    prepare(spark)
    as_of = to_utc(as_of)
    table = VersionedTable(spark, f"{_root(spark, 'token_supply_upsert', work_dir)}/supply", SUPPLY_SCHEMA)
    erc20 = load(spark, data_dir, "erc20_transfers", as_of, ["contract_address", "from", "to", "value", "evt_block_time"], dedupe=True)
    if table.version == 0:
        cut = utc_midnight(to_utc(catch_up_before) if catch_up_before else as_of) - _TICK
        table.commit(_supply_batch(erc20.filter(F.col("evt_block_time") <= ts(cut))), _mark(cut))
    merged_to = _instant(table.high_water)
    for end in _batch_ends(merged_to, as_of, batch_days):
        add = _supply_batch(erc20.filter((F.col("evt_block_time") > ts(merged_to)) & (F.col("evt_block_time") <= ts(end))))
        merged = table.read().unionByName(add).groupBy("contract_address").agg(
            F.sum("minted").alias("minted"), F.sum("burned").alias("burned"), F.sum("valued").cast("bigint").alias("valued"),
            F.sum("events").cast("bigint").alias("events"), F.max("last_event_time").alias("last_event_time"),
        )
        table.commit(merged, _mark(end))
        merged_to = end
    t = table.read()
    return t.select(
        "contract_address", "minted", "burned",
        F.when(F.col("valued") > 0, F.col("minted") - F.col("burned")).otherwise(F.lit(1e18)).alias("total_supply"),
        "events", "last_event_time",
    )


SNAPSHOT_SCHEMA = "contract_address string, blockchain string, symbol string, price double, minute timestamp"


def latest_price_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    work_dir: str | None = None,
    batch_days: int = 30,
) -> DataFrame:
    """The latest-price snapshot, built by merging batches of minute prices
    (``batch_days`` UTC days at a time, oldest first); a stored row is replaced
    only by a later minute (or a higher price at the same minute), so batch
    order does not matter."""
    prepare(spark)
    as_of = to_utc(as_of)
    table = VersionedTable(spark, f"{_root(spark, 'latest_price_upsert', work_dir)}/snapshot", SNAPSHOT_SCHEMA)
    minute = load(spark, data_dir, "minute_prices", as_of, ["contract_address", "blockchain", "minute", "price", "symbol"])
    if table.version == 0:
        first = minute.agg(F.min("minute").cast("string")).first()[0]
        if first is None:
            return table.read()
        merged_to = to_utc(datetime.fromisoformat(first)) - _TICK
    else:
        merged_to = _instant(table.high_water)
    for end in _batch_ends(merged_to, as_of, batch_days):
        add = latest_price_snapshot(minute.filter((F.col("minute") > ts(merged_to)) & (F.col("minute") <= ts(end))))
        merged = latest_price_snapshot(table.read().unionByName(add.select(*table.read().columns)))
        table.commit(merged, _mark(end))
        merged_to = end
    return table.read()


def daily_user_metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    chain: str = "base",
    first_run: date = date(2024, 1, 24),
    last_run: date = date(2024, 1, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """The daily user metrics for each run date's 18:00 UTC, one output
    partition per run date.  A stopped backfill resumes at the first missing
    run date; when every date asked for is there, they are all run again, and
    each replaces only its own partition."""
    prepare(spark)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "daily_user_metrics_backfill")
    dates = [first_run + timedelta(days=n) for n in range((last_run - first_run).days + 1)]
    missing = [d for d in dates if not path_exists(spark, f"{out}/run_date={d.isoformat()}/_SUCCESS")]
    for d in missing or dates:
        as_of = datetime(d.year, d.month, d.day, 18, 0, 0)
        result = reports.daily_user_metrics(spark, data_dir, as_of=as_of, chain=chain)
        result.write.mode("overwrite").parquet(f"{out}/run_date={d.isoformat()}")
    df = spark.read.parquet(out)
    cols = [c for c in df.columns if c != "run_date"]
    return df.select(F.col("run_date").cast("date").alias("run_date"), *cols).filter(
        (F.col("run_date") >= F.lit(first_run)) & (F.col("run_date") <= F.lit(last_run))
    )


#: The ten core reports run by the scheduled job, in run order.
SCHEDULED_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "active_address_count": lambda s, d, a, c, n: reports.active_address_count(s, d, as_of=a),
    "new_address_count": lambda s, d, a, c, n: reports.new_address_count(s, d, as_of=a, chain=c),
    "gas_by_period": lambda s, d, a, c, n: reports.gas_by_period(s, d, as_of=a, chain=c),
    "daily_user_metrics": lambda s, d, a, c, n: reports.daily_user_metrics(s, d, as_of=a, chain=c),
    "whale_transfers_with_balances": lambda s, d, a, c, n: reports.whale_transfers_with_balances(s, d, as_of=a, chain=c),
    "fees_by_period": lambda s, d, a, c, n: reports.fees_by_period(s, d, as_of=a),
    "latest_whale_transfers": lambda s, d, a, c, n: reports.latest_whale_transfers(s, d, as_of=a),
    "deployer_scorecard": lambda s, d, a, c, n: reports.deployer_scorecard(s, d, as_of=a, chain=c, days_ago=n),
    "monthly_new_addresses": lambda s, d, a, c, n: reports.monthly_new_addresses(s, d, as_of=a, chain=c),
    "deployer_scorecard_strict": lambda s, d, a, c, n: reports.deployer_scorecard_strict(s, d, as_of=a, chain=c, days_ago=n),
}


def scheduled_report_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    chain: str = "base",
    days_ago: int = 30,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the ten core reports for one ``as_of``, write each to its own
    folder under that instant, and return each report's row count.  A run that
    stopped half-way resumes after the reports it wrote; after a finished run
    all reports are run again and replaced."""
    prepare(spark)
    as_of = to_utc(as_of)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "scheduled_report_run")
    stamp = as_of.strftime("%Y%m%dT%H%M%SZ")
    progress = f"{out}/as_of={stamp}/_progress"
    done = {r.report for r in spark.read.schema("report string").json(progress).collect()} if path_exists(spark, progress) else set()
    if done == set(SCHEDULED_REPORTS):
        done = set()
    counts = []
    for name, run in SCHEDULED_REPORTS.items():
        path = f"{out}/as_of={stamp}/{name}"
        if name not in done:
            run(spark, data_dir, as_of, chain, days_ago).write.mode("overwrite").parquet(path)
            done.add(name)
            spark.createDataFrame([(r,) for r in sorted(done)], "report string").coalesce(1).write.mode("overwrite").json(progress)
        n = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        counts.append(n.select(F.lit(name).alias("report"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
