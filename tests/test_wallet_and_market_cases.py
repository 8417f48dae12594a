"""Circles, bursts, portfolios and moves between chains on small made-up tables, by hand or against plain recounts."""

import os
import random
import tempfile
from datetime import timedelta

import pytest

from ledgerlens.functions.columns import ZERO_ADDRESS
from ledgerlens.operators.graph import edges_on_cycles
from ledgerlens.plans import chain_activity, token_risk, valuation
from ledgerlens.sources.tables import TABLES
from ledgerlens.streaming.bursts import stream_whale_bursts
from test_small_cases import addr, t, tx, write


def delivery(i, when, usd, sender="a", receiver="b", token="tok", chain="base", late=timedelta(minutes=1)):
    return {"blockchain": chain, "tx_hash": f"0x{i:064x}", "evt_index": i, "block_time": when, "tx_from": addr(sender), "tx_to": addr(receiver),
            "from": addr(sender), "to": addr(receiver), "contract_address": addr(token), "symbol": token, "amount": 1.0, "amount_usd": usd, "ingested_at": when + late}


def plain_edges_on_cycles(edges):
    """Follow every edge from its end and see whether its start is reached."""
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    found = set()
    for a, b in edges:
        seen, todo = {b}, [b]
        while todo:
            new = after.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        if a != b and a in seen:
            found.add((a, b))
    return found


@pytest.mark.parametrize("vertices,count", [(40, 45), (60, 90), (12, 60)])
def test_edges_on_cycles_equal_a_plain_search(spark, vertices, count):
    r = random.Random(vertices)
    edges = [(f"{r.randrange(vertices):02d}", f"{r.randrange(vertices):02d}") for _ in range(count)]
    edges += [(f"c{i:02d}", f"c{(i + 1) % 30:02d}") for i in range(30)]  # one long circle
    edges += [(f"d{i:02d}", f"d{i + 1:02d}") for i in range(20)]  # a way that leads nowhere
    found = edges_on_cycles(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert len(found) == len(set(found))
    assert {tuple(x) for x in found} == plain_edges_on_cycles(set(edges))


def test_no_edges_have_no_cycles(spark):
    assert edges_on_cycles(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_circular_volume_by_hand(spark):
    day = t("01-10", "09:00")
    rows = [
        delivery(1, day, 10.0, "a", "b"), delivery(2, day - timedelta(hours=1), 20.0, "b", "c"), delivery(3, day, None, "c", "a"),  # a circle in any order
        delivery(4, day, 5.0, "c", "d"),  # leads out of it
        delivery(5, day, 7.0, "e", "e"),  # to itself
        delivery(6, day, 100.0, "f", "hub"), delivery(7, day, 100.0, "hub", "f"),  # back through an exchange only
        delivery(8, day, 1.0, "g", "h"), delivery(9, day + timedelta(days=1), 1.0, "h", "g"),  # back on another day
    ]
    rows += [rows[0] | {"ingested_at": day + timedelta(hours=5)}]  # delivered again
    labels = [{"address": addr("hub"), "blockchain": "base", "category": " CEX ", "name": "x", "created_at": day}]
    got = token_risk.wash_traded_volume_daily(spark, write(spark, {"evm_token_transfers": rows, "address_labels": labels})).orderBy("day").collect()
    assert [tuple(x)[3:] for x in got] == [(8, 243.0, 4, 37.0, 4), (1, 1.0, 0, 0.0, 0)]


def test_portfolio_by_hand(spark):
    when = t("01-10")
    move = lambda i, sender, receiver, token, value, chain="base": {
        "blockchain": chain, "contract_address": addr(token), "evt_tx_hash": f"0x{i:064x}", "evt_index": i, "evt_block_time": when, "evt_block_number": i,
        "from": sender if sender == ZERO_ADDRESS else addr(sender), "to": addr(receiver), "value": value}
    price = lambda token, minute, usd, chain="base": {"contract_address": addr(token), "blockchain": chain, "minute": minute, "price": usd}
    tables = {
        "erc20_transfers": [move(1, ZERO_ADDRESS, "w", "two", "500"), move(2, "w", "v", "two", "200"), move(3, ZERO_ADDRESS, "w", "two", "100", "ethereum"),
                            move(4, ZERO_ADDRESS, "w", "dull", "9"), move(5, ZERO_ADDRESS, "u", "two", "50"), move(6, "u", "v", "two", "50")],
        "latest_prices": [price("two", t("01-09"), 9.0), price("two", t("01-10"), 2.0), price("two", t("01-10"), 3.0), price("two", t("01-01"), 1.0, "ethereum")],
        "token_metadata": [{"contract_address": addr("two"), "blockchain": c, "decimals": d} for c, d in (("base", 2), ("base", None), ("ethereum", 2))],
    }
    got = {x.address: tuple(x)[1:] for x in valuation.wallet_portfolios(spark, write(spark, tables)).collect()}
    assert got == {addr("w"): (3, 1, 10.0, 90.0), addr("v"): (1, 0, 7.5, 100.0)}  # u has nothing left


def test_price_impact_by_hand(spark):
    price = lambda when, usd, token="tok": {"contract_address": addr(token), "blockchain": "base", "minute": when, "price": usd}
    tables = {
        "evm_token_transfers": [
            delivery(1, t("01-10", "09:30"), 2e6), delivery(2, t("01-30", "16:00"), 2e6, receiver="hub"),  # its next day is not over
            delivery(3, t("01-10", "09:30"), 2e6, token="dull"), delivery(4, t("01-10", "09:30"), 1e6), delivery(5, t("01-09", "23:00"), 2e6)],
        "minute_prices": [price(t("01-10", "09:30"), 2.0), price(t("01-10", "10:30"), 3.0), price(t("01-10", "10:31"), 9.0), price(t("01-11", "08:00"), 1.0)],
        "address_labels": [{"address": addr("hub"), "blockchain": "ethereum", "category": "cex", "name": "x", "created_at": t("01-01")}],
    }
    got = valuation.whale_price_impact(spark, write(spark, tables)).orderBy("evt_index").collect()
    assert [(x.evt_index, x.to_exchange, x.price_before, x.change_1h_pct, x.change_24h_pct) for x in got] == [
        (1, False, 2.0, 50.0, -50.0), (2, True, 1.0, 0.0, None), (3, False, None, None, None), (5, False, None, None, None)]


def test_moves_between_chains_by_hand(spark):
    rows = [tx(addr("a"), t("01-05")), tx(addr("a"), t("02-05"), chain="ethereum"), tx(addr("a"), t("02-06"), chain="base"), tx(addr("a"), t("02-07"), chain="ethereum"),
            tx(addr("a"), t("06-05")), tx(addr("b"), t("02-05"), chain="ethereum"), tx(addr("b"), t("02-06")), tx(None, t("02-06"))]
    got = chain_activity.wallet_migration_monthly(spark, write(spark, {"evm_transactions": rows}), t("06-30")).collect()
    assert {(x.month.month, x.from_status, x.to_status): x.wallets for x in got} == {
        (1, "new", "base"): 1, (2, "base", "ethereum"): 1, (2, "new", "base"): 1, (3, "ethereum", "inactive"): 1, (3, "base", "inactive"): 1, (6, "inactive", "base"): 1}


def test_gas_differences_by_hand(spark):
    a, b, c = tx(addr("a"), t("01-05"), 100), tx(addr("a"), t("01-05"), 50), tx(addr("a"), t("01-05"), 7)
    fee = lambda row, gas, when="01-05": {"blockchain": "base", "tx_hash": row["hash"], "block_time": t(when), "block_number": 1, "gas_used": gas, "gas_price": 1, "tx_fee": 1.0}
    fees = [fee(a, 110), fee(a, 110), fee(a, 20), fee(b, None), fee(b, 50, "01-06"), fee({"hash": "0xother"}, 3)]
    got = chain_activity.gas_report_reconciliation(spark, write(spark, {"evm_transactions": [a, a, b, c], "gas_fees": fees})).collect()
    assert [tuple(x)[2:] for x in got] == [(157, 7, 10, 3, 130, 293)]


def test_bursts_join_and_end(spark):
    """Read in two runs: the second brings a transfer that joins two bursts of the first."""
    nine = t("01-10", "09:00")
    at = lambda i, minutes, usd=6e5, late=1, **more: delivery(i, nine + timedelta(minutes=minutes), usd, late=timedelta(minutes=late), **more)
    first = [at(1, 0), at(2, 50, token="other"), at(3, 0, sender="c"), at(4, 30, sender="c"),  # exactly the gap apart: two bursts
             at(5, 0, 2e6, late=121, sender="d"), at(6, 10, None, sender="d")]
    second = [at(7, 25, 1.0, late=60), at(1, 0, late=100), at(8, 600, 3e6, sender="e")]
    live, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    for i, rows in enumerate((first, second)):
        schema = TABLES["evm_token_transfers"].schema
        table = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
        table.coalesce(1).toPandas().to_parquet(os.path.join(live, f"evm_token_transfers-{i}.parquet"), coerce_timestamps="us", allow_truncated_timestamps=True)
        got = stream_whale_bursts(spark, live, work_dir=work).orderBy("burst_start").collect()
        assert len(got) == 2 * i
    assert [(x.wallet, x.transfers, x.tokens, x.total_usd, x.largest_usd) for x in got] == [
        (addr("a"), 3, 2, 1_200_001.0, 6e5), (addr("e"), 1, 1, 3e6, 3e6)]
    assert got[0].burst_end.minute == 50
