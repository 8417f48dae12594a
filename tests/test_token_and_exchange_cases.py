"""Copied symbols, insiders, ownership, exchange customers and block gaps on made-up rows with answers worked out by hand."""

from datetime import timedelta

import pyarrow as pa
import pytest
from ledgerlens.plans import flows, token_risk
from test_small_cases import addr, t, write
from test_valuation import transfer

ZERO = "0x" + "0" * 40


def creation(token, when, deployer="dev", chain="base"):
    return {"blockchain": chain, "address": addr(token), "from": addr(deployer), "block_time": when, "block_number": 1, "tx_hash": f"0x{token}"}


def test_copies_of_a_symbol_in_any_disguise(spark):
    symbols = {"old": "USDx", "wide": "ＵＳＤｘ", "space": " usd​X ", "other": "USDy", "none": None, "blank": " ​ ", "late": "USDx"}
    tables = {
        "token_metadata": [{"contract_address": addr(k), "blockchain": "base", "symbol": s} for k, s in symbols.items() for _ in range(2)]
        + [{"contract_address": addr("old").upper().replace("0X", "0x"), "blockchain": "ethereum", "symbol": "usdx"}],
        "contract_creations": [creation(k, t("01-02") + timedelta(days=i)) for i, k in enumerate(symbols) if k != "late"]
        + [creation("old", t("01-20"), "thief", "ethereum"), creation("late", t("01-31"))],
    }
    found = token_risk.copycat_tokens(spark, write(spark, tables)).collect()
    assert {(r.contract_address, r.plain_symbol, r.original_address) for r in found} == {(addr(k), "usdx", addr("old")) for k in ("wide", "space")}


def test_insiders_hold_what_the_deployer_and_its_wallets_hold(spark):
    mint = lambda i, to, value: transfer(i, t("01-05"), "tok", value, receiver=to) | {"from": ZERO}
    funding = lambda i, sender, to: {"tx_hash": f"0x{i}", "trace_index": 0, "tx_block_time": t("01-01") + timedelta(hours=i), "tx_block_number": i,
                                     "from": addr(sender), "to": addr(to), "value": "5"}
    tables = {
        "contract_creations": [creation("tok", t("01-04")), creation("idle", t("01-04"))],
        "native_transfers": [funding(1, "dev", "friend"), funding(2, "else", "friend"), funding(3, "else", "buyer"), funding(4, "dev", "buyer")],
        "erc20_transfers": [mint(1, "dev", "20"), mint(2, "friend", "30"), mint(3, "buyer", "50"), mint(4, "gone", "7"), transfer(5, t("01-06"), "tok", "7", "gone", "buyer")],
    }
    rows = token_risk.token_insider_holdings(spark, write(spark, tables)).collect()
    assert [tuple(r) for r in rows] == [("base", addr("tok"), addr("dev"), 2, pytest.approx(2000 / 107), pytest.approx(5000 / 107))]


def test_ownership_spreads_and_concentrates(spark):
    mint = lambda i, day, to, value: transfer(i, t(day), "tok", value, receiver=to) | {"from": ZERO}
    rows = [mint(1, "01-02", "a", "100"), transfer(2, t("01-04"), "tok", "25", "a", "b"), transfer(3, t("01-09"), "tok", "75", "a", "b"),
            transfer(4, t("01-11"), "tok", "100", "b", "a") | {"to": ZERO}]
    rows += [mint(10 + i, "01-20", f"h{i}", str(2**i)) for i in range(12)]
    found = token_risk.token_holder_concentration_daily(spark, write(spark, {"erc20_transfers": rows})).orderBy("day").collect()
    assert [tuple(r)[3:] for r in found[:4]] == [(1, 0.0, 100.0), (2, 0.25, 100.0), (1, 0.0, 100.0), (0, None, None)]
    b = [2.0**i for i in range(12)]
    assert found[4].holders == 12
    assert found[4].gini == pytest.approx(sum((2 * i - 11) * x for i, x in enumerate(b)) / (12 * sum(b)), abs=1e-9)
    assert found[4].top10_share_pct == pytest.approx(100 * sum(b[2:]) / sum(b))


def test_days_without_holders_need_no_join(spark):
    """Days on which all is burnt are kept, and only the slices of a token are joined to its days."""
    rows = [transfer(1, t("01-02"), "tok", "5", "a", "b"), transfer(2, t("01-03"), "tok", "5", "b", "a"), transfer(3, t("01-04"), "burnt", "5", "a", "b") | {"to": ZERO}]
    found = token_risk.token_holder_concentration_daily(spark, write(spark, {"erc20_transfers": rows}))
    shares = {(r.contract_address, r.day.day): tuple(r)[3:] for r in found.collect()}
    assert shares == {(addr("tok"), 2): (1, 0.0, 100.0), (addr("tok"), 3): (0, None, None), (addr("burnt"), 4): (0, None, None)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1, plan


def test_wallets_that_pay_into_the_same_deposit_addresses_are_one_customer(spark):
    n = iter(range(100))

    def paid(sender, receiver, usd, day="01-10", hour="10:00"):
        i = next(n)
        return {"blockchain": "base", "tx_hash": f"0x{i}", "evt_index": i, "block_time": t(day, hour), "tx_from": addr(sender), "tx_to": addr("x"), "from": addr(sender),
                "to": addr(receiver), "contract_address": addr("tok"), "amount": 1.0, "amount_usd": usd, "ingested_at": t(day, hour)}

    transfers = [
        paid("alice1", "dep1", 100.0), paid("dep1", "cex", 90.0, hour="15:00"),  # 90 of 100 on the same day
        paid("alice1", "dep2", 50.0), paid("alice2", "dep2", 50.0), paid("dep2", "cex", 100.0),
        paid("bob", "late", 100.0), paid("late", "cex", 100.0, "01-11"),  # passed on a day later: no deposit address
        paid("carol", "keeps", 100.0), paid("keeps", "cex", 79.0),
        paid("cex", "dep3", 10.0), paid("dep3", "cex", 10.0),  # paid by a hub only: a group of its own
    ]
    labels = [{"address": addr("cex"), "blockchain": "base", "category": " CEX ", "name": "x", "created_at": t("01-01")}]
    again = [dict(r, ingested_at=r["ingested_at"] + timedelta(days=1)) for r in transfers[:4]]
    found = flows.exchange_customer_clusters(spark, write(spark, {"evm_token_transfers": transfers + again, "address_labels": labels})).collect()
    one = {addr(k) for k in ("alice1", "alice2", "dep1", "dep2")}
    expected = {a: ([addr("cex")] if a in (addr("dep1"), addr("dep2")) else [], min(one), 4) for a in one} | {addr("dep3"): ([addr("cex")], addr("dep3"), 1)}
    assert {r.address: (r.exchanges, r.cluster_id, r.cluster_size) for r in found} == expected


def test_balances_of_many_slices_are_ranked_together():
    """Two tokens of one group: each day of a slice has the figures of its own balances only."""
    rows = [("a", 1, 4.0, 1), ("b", 1, 5.0, 1), ("a", 3, 4.0, -1), ("a", 1, 6.0, 1), ("b", 2, 5.0, -1), ("a", 2, 4.0, 1)]
    columns = {"blockchain": [None] * 6, "contract_address": [r[0] for r in rows], "slice": pa.array([2] * 6, pa.int32())}
    columns |= {"day": pa.array([r[1] for r in rows], pa.timestamp("us", "UTC")), "balance": [r[2] for r in rows], "sign": pa.array([r[3] for r in rows], pa.int32())}
    states = token_risk._slice_states(pa.table(columns)).to_pylist()
    got = [(s["contract_address"], s["day"].microsecond, s["holders"], s["total"], s["ranked"], s["top"]) for s in states]
    a = [("a", 1, 2, 10.0, 16.0, [4.0, 6.0]), ("a", 2, 3, 14.0, 30.0, [4.0, 4.0, 6.0]), ("a", 3, 2, 10.0, 16.0, [4.0, 6.0])]
    assert sorted(got) == [*a, ("b", 1, 1, 5.0, 5.0, [5.0]), ("b", 2, 0, 0.0, 0.0, [])]
