"""Invariants, edge inputs and plan checks of the core reports."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, rows_of_spark
from ledgerlens.plans import chain_activity, flows, reports
from ledgerlens.sources.tables import SchemaError, TABLES

AS_OF = datetime(2024, 1, 30, 18, tzinfo=timezone.utc)


def _copy_with(src_dir, table, change):
    """A copy of the data folder where one table is rewritten by ``change``."""
    d = tempfile.mkdtemp(prefix="inv-")
    for name in TABLES:
        src = os.path.join(src_dir, f"{name}.parquet")
        t = pq.read_table(src)
        if name == table:
            t = change(t)
        pq.write_table(t, os.path.join(d, f"{name}.parquet"))
    return d


def test_rows_after_as_of_change_nothing(spark, sf001):
    def add_future(t):
        # Copies of every row moved to after the reporting instant.
        first = pc.min(t["tx_block_time"]).as_py()
        shift = AS_OF - first + timedelta(days=1)
        late = pc.add(t["tx_block_time"], pa.scalar(shift, pa.duration("us")))
        future = t.set_column(t.schema.get_field_index("tx_block_time"), "tx_block_time", late.cast(t["tx_block_time"].type))
        return pa.concat_tables([t, future])

    d = _copy_with(sf001, "native_transfers", add_future)
    assert rows_of_spark(reports.active_address_count(spark, d)) == rows_of_spark(reports.active_address_count(spark, sf001))


def test_hex_case_does_not_matter(spark, sf001):
    def upper(t):
        i = t.schema.get_field_index("from")
        ups = pc.utf8_upper(t["from"])
        return t.set_column(i, "from", pc.replace_substring(ups, "0X", "0x"))

    d = _copy_with(sf001, "native_transfers", upper)
    assert rows_of_spark(reports.active_address_count(spark, d)) == rows_of_spark(reports.active_address_count(spark, sf001))
    d2 = _copy_with(sf001, "evm_transactions", upper)
    assert_same_rows(rows_of_spark(reports.daily_user_metrics(spark, d2)), rows_of_spark(reports.daily_user_metrics(spark, sf001)))


def test_widening_the_window_never_lowers_the_count(spark, sf001):
    counts = [reports.active_address_count(spark, sf001, hours=h).first()[0] for h in (1, 24, 72, 24 * 30)]
    assert counts == sorted(counts)


def test_period_totals_never_shrink(spark, sf001):
    totals = [r[1] for r in reports.gas_by_period(spark, sf001).collect()]
    assert totals == sorted(totals)


def test_user_type_split_adds_up(spark, sf001):
    for r in reports.daily_user_metrics_true_counts(spark, sf001).collect():
        assert r["new_user_transactions"] + r["old_user_transactions"] == r["daily_transactions"]
        assert r["daily_transactions"] >= r["daily_active_addresses"]


def test_daily_new_addresses_sum_to_senders(spark, sf001):
    total = reports.daily_new_addresses(spark, sf001).groupBy().sum("new_addresses").first()[0]
    senders = reports.first_seen(spark, sf001).count()
    nulls = spark.read.parquet(f"{sf001}/evm_transactions.parquet").filter(
        "blockchain = 'base' AND `from` IS NULL AND block_time <= timestamp'2024-01-30 18:00:00'"
    ).limit(1).count()
    assert total == senders + nulls


def test_session_time_zone_is_pinned_to_utc(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of_spark(reports.daily_user_metrics(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, rows_of_spark(reports.daily_user_metrics(spark, sf001)))


def test_repartitioned_input_gives_the_same_result(spark, sf001):
    d = tempfile.mkdtemp(prefix="parts-")
    for name in TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(7).write.parquet(f"{d}/{name}.parquet")
    for job in (reports.daily_user_metrics, reports.whale_transfers_with_balances, reports.deployer_scorecard):
        assert_same_rows(rows_of_spark(job(spark, d)), rows_of_spark(job(spark, sf001)))


def test_missing_column_is_an_error(spark, sf001):
    d = _copy_with(sf001, "gas_fees", lambda t: t.drop(["gas_used"]))
    with pytest.raises(SchemaError):
        reports.gas_by_period(spark, d)


def test_extra_columns_are_ignored(spark, sf001):
    d = _copy_with(sf001, "gas_fees", lambda t: t.append_column("extra", pa.array(["x"] * t.num_rows)))
    assert rows_of_spark(reports.gas_by_period(spark, d)) == rows_of_spark(reports.gas_by_period(spark, sf001))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.daily_user_metrics, reports.gas_by_period, reports.fees_by_period, reports.whale_transfers_with_balances,
     reports.latest_whale_transfers, reports.deployer_scorecard, reports.active_address_count,
     chain_activity.transaction_type_distribution],
)
def test_plans_push_time_filters_and_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "LessThanOrEqual(" in plan and "PushedFilters" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_amount_filter_of_whale_volume_reaches_the_scan(spark, sf001):
    plan = _plan(flows.daily_whale_volume_by_token(spark, sf001))
    assert "IsNotNull(amount_usd)" in plan  # pushed along with the bound, which the printed plan cuts off
