"""Every job that has a plain-SQL statement gives the same rows as DuckDB at sf0.01."""

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from ledgerlens.plans import graph_jobs as gj
from ledgerlens.plans import plain_sql, reports, valuation

ORDERED = {"gas_by_period", "gas_by_period_disjoint", "fees_by_period", "latest_whale_transfers",
           "latest_whale_transfers_rolling", "daily_user_metrics", "daily_user_metrics_true_counts",
           "daily_user_metrics_full_last_day", "daily_user_metrics_filled_days",
           "trailing_period_totals", "bounded_period_totals"}


def test_taint_matches_sql_where_seeds_send(spark):
    """At sf0.01 no flagged wallet sends a token transfer, so check sf0.1 too."""
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    df = gj.token_flow_fixpoint_taint(spark, d)
    cols, expected = rows_of_duck(duck(d), plain_sql("token_flow_fixpoint_taint"))
    assert expected
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)
