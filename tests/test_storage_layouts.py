"""Tables kept as one file, several files or a folder of files give the same results."""

import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import reports
from ledgerlens.sources.tables import load

TABLES = ["evm_token_transfers", "solana_token_transfers", "evm_transactions", "gas_fees", "minute_prices", "solana_transactions"]


@pytest.fixture(scope="module")
def layouts(spark, sf001, tmp_path_factory):
    folder, several = tmp_path_factory.mktemp("folder"), tmp_path_factory.mktemp("several")
    for name in TABLES:
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        shutil.copy(next((folder / f"{name}.parquet").glob("part-*.parquet")), several / f"{name}-1.parquet")
    return str(folder), str(several)


def test_binary_addresses_equal_text(spark, sf001, tmp_path):
    t = spark.read.parquet(f"{sf001}/evm_transactions.parquet")
    t.withColumns({c: F.unhex(F.substring(F.col(f"`{c}`"), 3, 99)) for c in ("from", "to", "hash")}).write.parquet(f"{tmp_path}/evm_transactions.parquet")
    assert load(spark, str(tmp_path), "evm_transactions").exceptAll(load(spark, sf001, "evm_transactions").withColumn("hash", F.lower("hash"))).count() == 0
    assert reports.new_address_count(spark, str(tmp_path)).collect() == reports.new_address_count(spark, sf001).collect()


@pytest.mark.parametrize(("lamports", "sol"), [(1_004_999_999, 1.0), (1_005_000_000, 1.01)])
def test_fees_are_rounded_once(spark, tmp_path, lamports, sol):
    row = spark.sql(f"select 'x' id, 1L block_slot, timestamp'2024-01-30 17:00:00' block_time, 's' signer, {lamports}L fee, true success")
    row.write.parquet(f"{tmp_path}/solana_transactions.parquet")
    assert reports.fees_by_period(spark, str(tmp_path)).first()["total_fees_sol"] == sol
