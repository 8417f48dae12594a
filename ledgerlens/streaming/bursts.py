"""Wallets that move a large sum in one burst of transfers, however they split it.

Transfers are summed by wallet, token and slice of time as long as the gap that
ends a burst.  Two transfers of one slice are always less than that gap apart,
so slices never need to be split again, and a wallet that trades all day is a
row per slice and token, not a row per transfer.  Between micro-batches only the
slices of bursts that can still grow are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize, prepare
from ledgerlens.streaming.common import BatchStore, feed, run_foreach_batch, work_paths

SLICE_SCHEMA = "wallet string, slice bigint, token string, first timestamp, last timestamp, transfers bigint, usd double, largest double"

BURST_SCHEMA = (
    "wallet string, burst_start timestamp, burst_end timestamp, transfers bigint, tokens bigint, total_usd double, largest_usd double"
)


def merged_slices(slices: DataFrame) -> DataFrame:
    """One row per wallet, slice and token."""
    return slices.groupBy("wallet", "slice", "token").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("transfers").alias("transfers"),
        F.sum("usd").alias("usd"), F.max("largest").alias("largest"),
    )


def transfer_slices(transfers: DataFrame, gap_seconds: int) -> DataFrame:
    """Transfers summed by wallet, slice of ``gap_seconds`` and token."""
    return merged_slices(transfers.select(
        F.col("tx_from").alias("wallet"), F.floor(F.unix_seconds("block_time") / gap_seconds).alias("slice"),
        F.concat_ws(":", "blockchain", "contract_address").alias("token"), F.col("block_time").alias("first"), F.col("block_time").alias("last"),
        F.lit(1).cast("bigint").alias("transfers"), F.col("amount_usd").alias("usd"), F.col("amount_usd").alias("largest"),
    ))


def with_burst_start(slices: DataFrame, gap_seconds: int) -> DataFrame:
    """``slices`` with burst_start: a burst begins after ``gap_seconds`` or more without a transfer."""
    spans = slices.groupBy("wallet", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("wallet").orderBy("slice")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    spans = spans.withColumn("_start", F.when(F.coalesce(silence >= gap_seconds * 1_000_000, F.lit(True)), F.col("first")))
    start = F.last("_start", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return slices.join(spans.select("wallet", "slice", start.alias("burst_start")), ["wallet", "slice"])


def burst_totals(slices: DataFrame) -> DataFrame:
    """One row per burst of ``slices`` with burst_start."""
    return slices.groupBy("wallet", "burst_start").agg(
        F.max("last").alias("burst_end"), F.sum("transfers").alias("transfers"), F.count_distinct("token").alias("tokens"),
        F.sum("usd").alias("total_usd"), F.max("largest").alias("largest_usd"),
    )


def stream_whale_bursts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    gap_minutes: float = 30,
    lateness_hours: float = 2,
    min_usd: float = 1_000_000,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bursts in which a wallet sent more than ``min_usd``, of any token on any chain.

    A burst is a run of transfers less than ``gap_minutes`` apart.  Deliveries
    later than ``lateness_hours`` after their block are dropped, and repeated
    ones count once.  The feed is expected in order of arrival: a burst is
    written once no delivery that is still on time can extend it.  The result
    also holds the bursts that were open when the feed ended.
    """
    prepare(spark)
    out, checkpoint = work_paths(spark, "stream_whale_bursts", work_dir)
    store = BatchStore(spark, out)
    gap, late = int(gap_minutes * 60), int(lateness_hours * 3600)
    transfers = feed(spark, data_dir, "evm_token_transfers", max_files_per_trigger)
    on_time = F.unix_micros("ingested_at") - F.unix_micros("block_time") <= late * 1_000_000
    transfers = transfers.filter(on_time & F.col("amount_usd").isNotNull() & F.col("tx_from").isNotNull())
    once = transfers.withWatermark("block_time", f"{late + 1} seconds").dropDuplicatesWithinWatermark(["blockchain", "tx_hash", "evt_index"])

    def close_bursts(batch: DataFrame, batch_id: int) -> None:
        """Add a batch to the open slices, and write the bursts that are over.

        The row without a wallet holds the latest arrival so far.
        """
        batch = materialize(batch)
        arrival = batch.agg(F.max("ingested_at").alias("last"))
        known = store.read("open", SLICE_SCHEMA, before=batch_id).filter(F.col("batch_id") == batch_id - 1).drop("batch_id")
        slices = known.unionByName(transfer_slices(batch, gap)).unionByName(arrival, allowMissingColumns=True)
        slices = materialize(merged_slices(slices))
        latest = slices.filter("wallet is null")
        passed = latest.agg(F.max(F.unix_micros("last"))).first()[0] or 0
        slices = materialize(with_burst_start(slices.filter("wallet is not null"), gap))
        totals = materialize(burst_totals(slices))
        over = F.unix_micros("burst_end") + (gap + late) * 1_000_000 <= passed
        store.write(totals.filter(over & (F.col("total_usd") > min_usd)), "bursts", batch_id)
        growing = slices.join(totals.filter(~over).select("wallet", "burst_start"), ["wallet", "burst_start"], "left_semi")
        store.write(growing.drop("burst_start").unionByName(latest), "open", batch_id)

    run_foreach_batch(once, close_bursts, checkpoint)
    written = store.read("bursts", BURST_SCHEMA).drop("batch_id")
    state = store.read("open", SLICE_SCHEMA)
    last_batch = state.agg(F.max("batch_id")).first()[0]
    growing = state.filter((F.col("batch_id") == F.lit(last_batch)) & F.col("wallet").isNotNull()).drop("batch_id")
    still_open = burst_totals(with_burst_start(growing, gap)).filter(F.col("total_usd") > min_usd)
    return written.unionByName(still_open)
