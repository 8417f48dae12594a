"""Incremental jobs equal one-shot computations and are idempotent."""

import tempfile
from datetime import date, datetime, timezone

import pytest
from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from ledgerlens.plans import incremental as inc
from ledgerlens.plans import plain_sql, reports


def _check(df, sf, name):
    cols, expected = rows_of_duck(duck(sf), plain_sql(name))
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)


def test_wallet_totals_day_by_day_equals_one_shot(spark, sf001):
    work = tempfile.mkdtemp(prefix="wt-inc-")
    catch_up = datetime(2024, 1, 20, tzinfo=timezone.utc)
    df = inc.wallet_token_totals_incremental(spark, sf001, work_dir=work, catch_up_before=catch_up)
    _check(df, sf001, "wallet_token_totals_incremental")
    _check(inc.wallet_token_totals_incremental(spark, sf001, work_dir=work), sf001, "wallet_token_totals_incremental")


def test_token_supply_upsert(spark, sf001):
    work = tempfile.mkdtemp(prefix="ts-inc-")
    df = inc.token_supply_upsert(spark, sf001, work_dir=work, catch_up_before=datetime(2024, 1, 25, tzinfo=timezone.utc))
    _check(df, sf001, "token_supply_upsert")
    _check(inc.token_supply_upsert(spark, sf001, work_dir=work), sf001, "token_supply_upsert")


def test_latest_price_upsert_any_batch_size(spark, sf001):
    _check(inc.latest_price_upsert(spark, sf001, batch_days=7), sf001, "latest_price_upsert")
    _check(inc.latest_price_upsert(spark, sf001, batch_days=400), sf001, "latest_price_upsert")


def test_backfill_partitions_equal_single_runs(spark, sf001):
    out = tempfile.mkdtemp(prefix="bf-") + "/metrics"
    df = inc.daily_user_metrics_backfill(spark, sf001, first_run=date(2024, 1, 28), last_run=date(2024, 1, 30), output_dir=out)
    assert df.columns[0] == "run_date"
    for d in (date(2024, 1, 28), date(2024, 1, 30)):
        one = reports.daily_user_metrics(spark, sf001, as_of=datetime(d.year, d.month, d.day, 18, tzinfo=timezone.utc))
        part = df.filter(df.run_date == d).drop("run_date")
        assert_same_rows(rows_of_spark(part), rows_of_spark(one))
    # A second run replaces every date and returns the same rows.
    n = df.count()
    again = inc.daily_user_metrics_backfill(spark, sf001, first_run=date(2024, 1, 28), last_run=date(2024, 1, 30), output_dir=out)
    assert again.count() == n


def test_scheduled_run_counts(spark, sf001):
    out = tempfile.mkdtemp(prefix="sched-")
    got = dict(inc.scheduled_report_run(spark, sf001, output_dir=out).collect())
    assert set(got) == set(inc.SCHEDULED_REPORTS)
    assert got["active_address_count"] == 1
    assert got["daily_user_metrics"] == reports.daily_user_metrics(spark, sf001).count()
    assert got["deployer_scorecard"] == reports.deployer_scorecard(spark, sf001).count()


RUNS = [datetime(2024, 1, 10, 7, tzinfo=timezone.utc), datetime(2024, 1, 29, 6, tzinfo=timezone.utc), datetime(2024, 1, 30, 18, tzinfo=timezone.utc)]


def test_finished_runs_are_replaced_and_unfinished_ones_resumed(spark, sf001, monkeypatch):
    out = tempfile.mkdtemp(prefix="again-")
    calls = []

    def report(name, fail=False):
        def run(s, d, a, c, n):
            if fail and name not in calls:
                calls.append(name)
                raise RuntimeError("stopped on purpose for the test")
            calls.append(name)
            return s.range(len(calls))
        return run

    monkeypatch.setattr(inc, "SCHEDULED_REPORTS", {"a": report("a"), "b": report("b", fail=True)})
    with pytest.raises(RuntimeError):
        inc.scheduled_report_run(spark, sf001, output_dir=out)
    assert dict(inc.scheduled_report_run(spark, sf001, output_dir=out).collect()) == {"a": 1, "b": 3}
    assert dict(inc.scheduled_report_run(spark, sf001, output_dir=out).collect()) == {"a": 4, "b": 5}
    monkeypatch.setattr(inc.reports, "daily_user_metrics", lambda s, d, as_of, chain: s.range(len(calls)).withColumnRenamed("id", "day"))
    day = {"first_run": date(2024, 1, 1), "last_run": date(2024, 1, 2), "output_dir": f"{out}/metrics"}
    assert inc.daily_user_metrics_backfill(spark, sf001, **day).count() == 10
    calls.append("changed source")
    assert inc.daily_user_metrics_backfill(spark, sf001, **day | {"last_run": date(2024, 1, 1)}).count() == 6
    assert spark.read.parquet(f"{out}/metrics").count() == 11
