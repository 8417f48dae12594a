"""Small made-up tables with answers worked out by hand from the report definitions."""

import math
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from ledgerlens.plans import flows, graph_jobs, reports, token_jobs
from ledgerlens.sources.tables import TABLES

UTC = timezone.utc
AS_OF = datetime(2024, 1, 30, 18, tzinfo=UTC)


def addr(tag: str) -> str:
    """A made-up address built from a short tag."""
    return "0x" + tag.encode().hex().rjust(40, "0")[-40:]


def t(month_day: str, hm: str = "00:00:00") -> datetime:
    m, d = month_day.split("-")
    hh, mm, *ss = hm.split(":")
    return datetime(2024, int(m), int(d), int(hh), int(mm), int(ss[0]) if ss else 0, tzinfo=UTC)


def write(spark, tables: dict) -> str:
    d = tempfile.mkdtemp(prefix="cases-")
    for name, spec in TABLES.items():
        rows = tables.get(name, [])
        cols = [f.name for f in spec.schema.fields]
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, spec.schema).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d


def tx(sender, when, gas=100, chain="base", i=[0]):
    i[0] += 1
    return {"hash": f"0x{i[0]:064x}", "blockchain": chain, "block_number": i[0], "block_time": when, "from": sender,
            "to": addr("r"), "value": "1", "gas_used": gas, "gas_price": 1, "nonce": i[0], "success": True}


def test_active_addresses_g1(spark):
    rows = [
        {"from": addr("a"), "to": addr("b"), "tx_block_time": t("01-30", "10:00"), "value": "5"},
        {"from": addr("b"), "to": addr("c"), "tx_block_time": t("01-29", "18:00"), "value": "2"},
        {"from": addr("d"), "to": addr("e"), "tx_block_time": t("01-30", "10:00"), "value": "1"},
        {"from": addr("f"), "to": addr("g"), "tx_block_time": t("01-29", "17:59:59"), "value": "9"},
        {"from": addr("h").upper().replace("0X", "0x"), "to": None, "tx_block_time": t("01-30", "11:00"), "value": "1" + "0" * 20},
    ]
    for i, r in enumerate(rows):
        r.update(tx_hash=f"0x{i:064x}", trace_index=0, tx_block_number=i)
    d = write(spark, {"native_transfers": rows})
    assert reports.active_address_count(spark, d).first()[0] == 4
    empty = write(spark, {})
    assert reports.active_address_count(spark, empty).collect()[0][0] == 0


G2 = {
    "a": ["01-20 09:00", "01-25 09:00", "01-27 09:00", "01-27 10:00", "01-28 09:00", "01-30 09:00"],
    "b": ["01-27 11:00", "01-29 00:00"],
    "c": ["01-28 10:00"],
    "d": ["01-28 11:00"],
    "e": ["01-29 19:00"],
}


def _g2_dir(spark):
    rows = [tx(addr(s), t(*w.split(" "))) for s, ws in G2.items() for w in ws]
    return write(spark, {"evm_transactions": rows})


def test_new_addresses_and_daily_metrics_g2(spark):
    d = _g2_dir(spark)
    assert reports.new_address_count(spark, d).first()[0] == 1
    monthly = reports.monthly_new_addresses(spark, d).collect()
    assert [(r[0], r[1]) for r in monthly] == [(datetime(2024, 1, 1), 5)]
    got = [r.asDict() for r in reports.daily_user_metrics(spark, d).collect()]
    want = [
        (datetime(2024, 1, 29), 1, 1.0, 1, 0, 1, 1, 100, -50.0),
        (datetime(2024, 1, 28), 2, 1.0, 2, 1, 3, 3, 300, 100.0),
        (datetime(2024, 1, 27), 1, 1.0, 5, 0, 5, 2, 300, 0.0),
        (datetime(2024, 1, 20), 1, 1.0, 1, 0, 1, 1, 100, None),
    ]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g["day"], g["new_addresses"], g["new_address_avg_7d"], g["new_user_transactions"],
                g["old_user_transactions"], g["daily_transactions"], g["daily_active_addresses"],
                g["daily_gas_used"], g["daily_growth_rate"]) == w
        assert g["retention_rate_7d"] is None
    true = {r["day"]: r for r in reports.daily_user_metrics_true_counts(spark, d).collect()}
    assert true[datetime(2024, 1, 27)]["daily_transactions"] == 3
    full = {r["day"]: r for r in reports.daily_user_metrics_full_last_day(spark, d).collect()}
    assert full[datetime(2024, 1, 29)]["daily_active_addresses"] == 2
    filled = reports.daily_user_metrics_filled_days(spark, d).collect()
    assert len(filled) == 365
    assert {r["day"]: r["new_addresses"] for r in filled}[datetime(2024, 1, 25)] == 0


def test_all_rows_of_an_active_wallet_day_count(spark):
    """Of yesterday only midnight is activity, but the wallet's later rows that day weigh it and add their gas."""
    rows = [tx(addr("a"), t("01-29")), tx(addr("a"), t("01-29", "12:00"), gas=50), tx(addr("b"), t("01-29", "13:00"))]
    d = write(spark, {"evm_transactions": rows})
    figures = ["new_addresses", "new_user_transactions", "daily_transactions", "daily_active_addresses", "daily_gas_used"]
    assert [tuple(r) for r in reports.daily_user_metrics(spark, d).select(figures).collect()] == [(2, 2, 2, 1, 150)]
    assert [tuple(r) for r in reports.daily_user_metrics_true_counts(spark, d).select(figures).collect()] == [(2, 1, 1, 1, 150)]
    assert [tuple(r) for r in reports.daily_user_metrics_full_last_day(spark, d).select(figures).collect()] == [(2, 5, 5, 2, 250)]
    assert reports.daily_transactions_by_user_type(spark, d).first()["daily_transactions"] == 2


def test_windows_g3(spark):
    rows = []
    for k in range(1, 9):
        day = t("01-10") + timedelta(days=k - 1)
        rows += [tx(addr(f"g3-{k}-{j}"), day + timedelta(hours=9)) for j in range(k)]
    d = write(spark, {"evm_transactions": rows})
    got = {r["day"]: r for r in reports.daily_user_metrics(spark, d).collect()}
    last = got[datetime(2024, 1, 17)]
    assert last["new_address_avg_7d"] == 5.0
    assert last["retention_rate_7d"] == 800.0
    assert last["daily_growth_rate"] == 14.29
    assert got[datetime(2024, 1, 13)]["new_address_avg_7d"] == 3.0
    assert sum(r["retention_rate_7d"] is None for r in got.values()) == 7


AGES = [(timedelta(hours=1), 100, 1e9), (timedelta(hours=24), 200, 2e9), (timedelta(hours=30), 400, 20e9),
        (timedelta(days=40), 800, 8e9), (timedelta(days=100), 1600, 16e9)]


def _periods_dir(spark, ages):
    gas = [{"blockchain": "base", "block_time": AS_OF - a, "block_number": i, "tx_hash": f"0x{i:064x}", "tx_from": addr("p"),
            "gas_used": g, "gas_price": 1, "tx_fee": 0.1, "tx_fee_usd": 1.0} for i, (a, g, _) in enumerate(ages)]
    sol = [{"id": "S" * 60 + str(i), "block_slot": i, "block_time": AS_OF - a, "signer": "K" * 44, "fee": int(f), "success": True}
           for i, (a, _, f) in enumerate(ages)]
    return write(spark, {"gas_fees": gas, "solana_transactions": sol})


def test_period_totals_g4(spark):
    d = _periods_dir(spark, AGES)
    gas = [(r[0], r[1] * 1e18) for r in reports.gas_by_period(spark, d).collect()]
    assert [g[0] for g in gas] == ["Last 24 Hours", "Previous 24 Hours", "Last 30 Days", "Last 60 Days", "Last 90 Days"]
    assert all(math.isclose(a, b) for (_, a), b in zip(gas, [300, 700, 700, 1500, 1500]))
    fees = [r[1] for r in reports.fees_by_period(spark, d).collect()]
    assert fees == [3.0, 20.0, 23.0, 31.0, 31.0]
    only = _periods_dir(spark, [AGES[3]])
    assert [r[0] for r in reports.gas_by_period(spark, only).collect()] == ["Last 60 Days", "Last 90 Days"]


G5 = [("h1", "w", "USDC", "01-10 12:00", 500.0), ("h2", "w", "USDC", "01-29 01:00", 2_000_000.0),
      ("h3", "w", "USDC", "01-30 09:00", 3_000_000.0), ("h4", "w", "USDC", "01-30 10:00", 1_000_000.0),
      ("h5", "w", None, "01-30 11:00", 5_000_000.0), ("h6", "x", "USDC", "01-30 12:00", 4_000_000.0)]


def test_whales_g5(spark):
    evm = [{"blockchain": "base", "tx_hash": h, "evt_index": 0, "block_time": t(*when.split(" ")), "tx_from": addr(w),
            "tx_to": addr("dst"), "from": addr(w), "to": addr("dst"), "contract_address": addr("usdc"), "symbol": s,
            "amount": usd, "amount_usd": usd, "ingested_at": t(*when.split(" "))} for h, w, s, when, usd in G5]
    # A re-delivery of h3 arriving later must not change anything.
    evm.append(dict(evm[2], ingested_at=t("01-30", "15:00")))
    sol = [{"tx_id": h, "instruction_index": 0, "block_time": t(*when.split(" ")), "from_owner": "O" + w * 40,
            "to_owner": "D" * 44, "token_mint_address": "M" * 44, "symbol": s, "amount": usd, "amount_usd": usd,
            "ingested_at": t(*when.split(" "))} for h, w, s, when, usd in G5]
    d = write(spark, {"evm_token_transfers": evm, "solana_token_transfers": sol})
    got = reports.whale_transfers_with_balances(spark, d, exclude=[addr("x")]).collect()
    assert [(r["transaction_hash"], r["before_balance"], r["after_balance"]) for r in got] == [
        ("h3", 2_000_500.0, 3_000_500.0), ("h2", 2_000_500.0, 4_000_500.0)]
    assert [r[0] for r in reports.latest_whale_transfers(spark, d).collect()] == ["h6", "h5", "h3", "h2"]
    assert [r[0] for r in reports.latest_whale_transfers(spark, d, limit=2).collect()] == ["h6", "h5"]
    assert [r[0] for r in reports.latest_whale_transfers_rolling(spark, d).collect()] == ["h6", "h5", "h3"]


ZERO = "0x" + "0" * 40


def _g6_tables(extra_latest=()):
    created = t("01-20", "12:00")
    creations = [{"blockchain": "base", "address": addr(tk), "from": addr(dep), "block_time": created, "block_number": i,
                  "tx_hash": f"0x{i:064x}"} for i, (tk, dep) in enumerate([("t1", "p"), ("t2", "p"), ("t3", "p"), ("t4", "q")])]
    e = 10**18
    moves = [("t1", ZERO, addr("h"), 1000 * e), ("t1", addr("h"), ZERO, 200 * e), ("t3", ZERO, addr("h"), 5 * e),
             ("t4", addr("h"), ZERO, 100 * e)]
    erc20 = [{"blockchain": "base", "contract_address": addr(tk), "evt_tx_hash": f"0x{i:064x}", "evt_index": 0,
              "evt_block_time": created, "evt_block_number": i, "from": f, "to": to, "value": str(v)}
             for i, (tk, f, to, v) in enumerate(moves)]
    meta = [{"contract_address": addr(tk), "blockchain": "base", "symbol": tk.upper(), "name": tk, "decimals": 18} for tk in ("t1", "t3")]
    latest = [{"contract_address": addr(tk), "blockchain": "base", "symbol": tk, "price": p, "minute": t("01-30", "17:00")}
              for tk, p in [("t1", 2.0), ("t2", 4.0), ("t4", 1.0), *extra_latest]]
    minute = [{"contract_address": addr(tk), "blockchain": "base", "minute": t("01-25", "10:00"), "price": p, "symbol": tk}
              for tk, p in [("t1", 3.0), ("t2", 5.0), ("t4", 10.0)]]
    return {"contract_creations": creations, "erc20_transfers": erc20, "token_metadata": meta, "latest_prices": latest,
            "minute_prices": minute}


def test_deployers_g6(spark):
    d = write(spark, _g6_tables())
    got = {r["deployer"]: r for r in reports.deployer_scorecard(spark, d).collect()}
    p, q = got[addr("p")], got[addr("q")]
    assert (p["tokens_created"], p["average_market_cap"], p["success_rate"]) == (2, 800.0, 50.0)
    assert (p["avg_current_price_usd"], p["avg_total_supply"], p["avg_decimals"]) == (3.0, 8e20, 18.0)
    assert (q["tokens_created"], q["average_market_cap"], q["success_rate"]) == (1, 100.0, 100.0)
    assert (q["avg_total_supply"], q["avg_decimals"]) == (-1e20, None)
    strict = {r["deployer"]: r for r in reports.deployer_scorecard_strict(spark, d).collect()}
    assert strict[addr("p")]["tokens_created"] == 3
    assert strict[addr("p")]["average_market_cap"] == pytest.approx(1600 / 3)
    assert strict[addr("p")]["success_rate"] == 0.0
    assert (strict[addr("q")]["average_market_cap"], strict[addr("q")]["success_rate"]) == (0.0, 0.0)
    default = {r["deployer"]: r for r in reports.deployer_scorecard_default_supply(spark, d).collect()}
    assert default[addr("p")]["average_market_cap"] == pytest.approx((1600 + 4 * 1e18 / 1e18) / 2)


def test_repeated_price_multiplies_rows_g6(spark):
    d = write(spark, _g6_tables(extra_latest=[("t1", 8.0)]))
    p = {r["deployer"]: r for r in reports.deployer_scorecard(spark, d).collect()}[addr("p")]
    assert p["tokens_created"] == 2
    assert p["average_market_cap"] == pytest.approx(8000 / 3)
    assert p["success_rate"] == pytest.approx(200 / 3)
    clean = {r["deployer"]: r for r in reports.deployer_scorecard_clean_inputs(spark, d).collect()}[addr("p")]
    assert clean["success_rate"] == 50.0


def test_holder_concentration_by_hand(spark):
    zero = "0x" + "0" * 40
    tok_one, tok_even, tok_mixed = addr("t1"), addr("t2"), addr("t3")
    moves = [
        # t1: one holder ends with everything (minted 10, moved on once).
        (tok_one, zero, addr("a"), "10"), (tok_one, addr("a"), addr("b"), "10"),
        # t2: four holders with 5 each.
        *[(tok_even, zero, addr(h), "5") for h in "cdef"],
        # t3: balances 6, 3, 1 and one negative holder, which is left out.
        (tok_mixed, zero, addr("g"), "6"), (tok_mixed, zero, addr("h"), "3"),
        (tok_mixed, addr("x"), addr("i"), "1"),
        # A transfer without a value counts for nothing.
        (tok_mixed, zero, addr("j"), None),
    ]
    rows = [
        {"blockchain": "base", "contract_address": c, "evt_block_number": i, "evt_block_time": t("01-10"),
         "evt_index": 0, "evt_tx_hash": f"0x{i:064x}", "from": f, "to": to, "value": v}
        for i, (c, f, to, v) in enumerate(moves)
    ]
    d = write(spark, {"erc20_transfers": rows})
    got = {r.contract_address: r for r in token_jobs.token_holder_concentration(spark, d, k=2).collect()}
    assert got[tok_one].holders == 1 and got[tok_one].hhi == 1.0 and got[tok_one].top_share_pct == 100.0
    assert got[tok_even].holders == 4 and math.isclose(got[tok_even].hhi, 0.25)
    assert math.isclose(got[tok_even].top_share_pct, 50.0) and math.isclose(got[tok_even].largest_share_pct, 25.0)
    assert got[tok_mixed].holders == 3 and math.isclose(got[tok_mixed].hhi, (36 + 9 + 1) / 100)
    assert math.isclose(got[tok_mixed].top_share_pct, 90.0) and math.isclose(got[tok_mixed].largest_share_pct, 60.0)


def test_exchange_deposit_clusters_by_hand(spark):
    ex1, ex2 = addr("ex1"), addr("ex2")
    # Made-up label rows for two exchange hot wallets.
    labels = [
        {"address": ex1, "blockchain": "base", "category": " CEX ", "name": "Made-up Exchange One", "created_at": t("01-01")},
        {"address": ex2, "blockchain": "base", "category": "cex", "name": "Made-up Exchange Two", "created_at": t("01-01")},
    ]
    moves = [
        # d1 receives 100, sends exactly 80 to ex1: a deposit wallet (the bound is inclusive).
        (addr("s"), addr("d1"), 100.0), (addr("d1"), ex1, 80.0),
        # d2 receives 100, sends 79.9 to ex1: not one.
        (addr("s"), addr("d2"), 100.0), (addr("d2"), ex1, 79.9),
        # d3 sends 90 to each exchange: a tie goes to the smaller address.
        (addr("s"), addr("d3"), 100.0), (addr("d3"), ex1, 90.0), (addr("d3"), ex2, 90.0),
        # ex2 itself forwards everything to ex1 but is an exchange, so not a depositor.
        (ex2, ex1, 500.0),
        # d4 only sends: no inflow, so no share.
        (addr("d4"), ex1, 10.0),
        # A transfer without a USD value counts for nothing.
        (addr("s"), addr("d5"), None), (addr("d5"), ex1, 1.0),
    ]
    rows = [
        {"blockchain": "base", "tx_hash": f"0x{i:064x}", "evt_index": 0, "block_time": t("01-10"), "tx_from": f, "tx_to": to,
         "from": f, "to": to, "contract_address": addr("tok"), "symbol": "TOK", "amount": 1.0, "amount_usd": usd,
         "ingested_at": t("01-10")}
        for i, (f, to, usd) in enumerate(moves)
    ]
    d = write(spark, {"evm_token_transfers": rows, "address_labels": labels})
    got = {r.exchange_address: r for r in flows.exchange_deposit_clusters(spark, d).collect()}
    assert ex1 < ex2
    # d1 at exactly 80% and d3 by the tie; ex2, d2, d4 and d5 are not deposit wallets.
    assert set(got) == {ex1}
    assert got[ex1].deposit_wallets == 2
    assert got[ex1].forwarded_usd == 170.0 and got[ex1].deposit_inflow_usd == 200.0
    assert got[ex1].exchange_name == "Made-up Exchange One"


def test_wallet_retention_by_label_by_hand(spark):
    from ledgerlens.plans import chain_activity

    # Made-up labels: a is both a bot and retail, b is retail, c has no label.
    labels = [
        {"address": addr("a"), "blockchain": "base", "category": "trading_bot", "name": "made-up", "created_at": t("01-01")},
        {"address": addr("a"), "blockchain": "base", "category": " Retail", "name": "made-up", "created_at": t("01-01")},
        {"address": addr("b"), "blockchain": "base", "category": "retail", "name": "made-up", "created_at": t("01-01")},
        # A label on another chain does not apply on base.
        {"address": addr("c"), "blockchain": "ethereum", "category": "retail", "name": "made-up", "created_at": t("01-01")},
    ]
    # Weeks start on Mondays: 2024-01-01, 01-08, 01-15.
    txs = [
        tx(addr("a"), t("01-02")), tx(addr("a"), t("01-09")),
        tx(addr("b"), t("01-03")), tx(addr("b"), t("01-17")),
        tx(addr("c"), t("01-04")), tx(addr("c"), t("01-05")),
    ]
    d = write(spark, {"evm_transactions": txs, "address_labels": labels})
    got = {
        (r.category, str(r.cohort_week), r.week_offset): (r.cohort_size, r.active_senders, r.retention_pct)
        for r in chain_activity.wallet_retention_by_label(spark, d).collect()
    }
    assert got == {
        ("trading_bot", "2024-01-01", 0): (1, 1, 100.0),
        ("trading_bot", "2024-01-01", 1): (1, 1, 100.0),
        ("retail", "2024-01-01", 0): (2, 2, 100.0),
        ("retail", "2024-01-01", 1): (2, 1, 50.0),
        ("retail", "2024-01-01", 2): (2, 1, 50.0),
        ("unlabelled", "2024-01-01", 0): (1, 1, 100.0),
    }


def test_deployer_rollup_by_hand(spark):
    from ledgerlens.plans import blocks

    zero = "0x" + "0" * 40
    tok_a, tok_b, tok_old = addr("ta"), addr("tb"), addr("to")
    dev, dev2 = addr("dev"), addr("dev2")
    creations = [
        # tok_a is created on base and again on arbitrum (same address), by dev.
        {"blockchain": "base", "address": tok_a, "from": dev, "block_time": t("01-20"), "block_number": 1, "tx_hash": "0x" + "1" * 64},
        {"blockchain": "arbitrum", "address": tok_a, "from": dev, "block_time": t("01-21"), "block_number": 2, "tx_hash": "0x" + "2" * 64},
        # tok_b on base by dev2, created twice (a copy): counted once.
        {"blockchain": "base", "address": tok_b, "from": dev2, "block_time": t("01-22"), "block_number": 3, "tx_hash": "0x" + "3" * 64},
        {"blockchain": "base", "address": tok_b, "from": dev2, "block_time": t("01-22"), "block_number": 3, "tx_hash": "0x" + "3" * 64},
        # Created before the 30-day look-back: left out.
        {"blockchain": "base", "address": tok_old, "from": dev, "block_time": datetime(2023, 11, 1, tzinfo=UTC), "block_number": 0, "tx_hash": "0x" + "4" * 64},
    ]
    latest = [
        {"contract_address": c, "blockchain": "base", "symbol": "T", "price": p, "minute": t("01-30", "12:00")}
        for c, p in [(tok_a, 2.0), (tok_b, 0.5), (tok_old, 1.0)]
    ]
    minute = [
        {"contract_address": tok_a, "blockchain": "base", "minute": t("01-25"), "price": 3.0, "symbol": "T"},
        {"contract_address": tok_b, "blockchain": "base", "minute": t("01-25"), "price": 0.5, "symbol": "T"},
    ]
    # Decimals 0 for tok_a on base only; elsewhere 18 is assumed.
    meta = [{"contract_address": tok_a, "blockchain": "base", "symbol": "T", "name": "T", "decimals": 0}]
    mints = [
        {"blockchain": "base", "contract_address": tok_a, "evt_block_number": 1, "evt_block_time": t("01-20"), "evt_index": 0,
         "evt_tx_hash": "0x" + "5" * 64, "from": zero, "to": dev, "value": "1000"},
        {"blockchain": "base", "contract_address": tok_b, "evt_block_number": 3, "evt_block_time": t("01-22"), "evt_index": 0,
         "evt_tx_hash": "0x" + "6" * 64, "from": zero, "to": dev2, "value": "4" + "0" * 21},
    ]
    d = write(spark, {"contract_creations": creations, "latest_prices": latest, "minute_prices": minute,
                      "token_metadata": meta, "erc20_transfers": mints})
    got = {(r.blockchain, r.deployer): r for r in blocks.deployer_rollup(spark, d).collect()}
    assert set(got) == {("base", dev), ("arbitrum", dev), ("base", dev2)}
    # base tok_a: 2.0 * 1000 / 10^0 = 2000 now; peak 3.0 * 1000 = 3000 >= 1000.
    assert got[("base", dev)].tokens_created == 1 and got[("base", dev)].average_market_cap == 2000.0
    assert got[("base", dev)].success_rate == 100.0
    # arbitrum tok_a has no decimals there: 18, so 2.0 * 1000 / 1e18 and no success.
    assert math.isclose(got[("arbitrum", dev)].average_market_cap, 2.0e-15)
    assert got[("arbitrum", dev)].success_rate == 0.0
    # tok_b: 0.5 * 4e21 / 1e18 = 2000; peak 0.5 gives 2000 >= 1000.
    assert got[("base", dev2)].tokens_created == 1 and math.isclose(got[("base", dev2)].average_market_cap, 2000.0)
    assert got[("base", dev2)].success_rate == 100.0


def transfer(i, sender, receiver, usd, when, arrived=None):
    """A made-up token transfer; the same ``i`` is the same transfer delivered again."""
    return {"blockchain": "base", "tx_hash": f"0x{i:064x}", "evt_index": 0, "block_time": when, "tx_from": sender, "tx_to": receiver,
            "from": sender, "to": receiver, "contract_address": addr("tok"), "symbol": "TOK", "amount": 1.0, "amount_usd": usd,
            "ingested_at": arrived or when}


def label(tag, category):
    return {"address": addr(tag), "blockchain": "base", "category": category, "name": tag, "created_at": t("01-01")}


FLOWS = {
    "evm_token_transfers": [
        transfer(1, addr("w"), addr("x"), 2e6, t("01-28", "10:00")),
        transfer(1, addr("w"), addr("x"), 2e6, t("01-28", "10:00"), t("01-29", "10:00")),  # delivered twice
        transfer(2, addr("w"), addr("m"), 50.0, t("01-28", "11:00")),
        transfer(3, addr("m"), addr("n"), 1e6, t("01-28", "12:00")),  # exactly at the bound: not large
        transfer(4, addr("x"), addr("m"), 30.0, t("01-28", "13:00")),
        transfer(5, addr("x"), addr("z"), None, t("01-28", "14:00")),  # no price
        transfer(6, addr("w"), addr("q"), 5e6, t("01-30", "18:01")),  # after the reporting instant
    ],
    "address_labels": [label("x", "cex"), label("w", "fund")],
    "evm_transactions": [tx(addr("w"), t("01-03")), tx(addr("w"), t("01-02"), chain="ethereum"), tx(addr("m"), t("01-01"))],
}


def test_whale_flows_by_hand(spark):
    d = write(spark, FLOWS)
    (whale,) = flows.whale_wallet_profiles(spark, d).collect()
    assert whale[:5] == (addr("w"), 1, 2e6, 2e6 + 50, 1) and whale["labels"] == ["fund"]
    assert whale["first_seen"].day == 2
    (day,) = flows.daily_whale_volume_by_token(spark, d).collect()
    assert day[2:] == ("TOK", 1, 2e6, 1)
    (net,) = flows.exchange_net_flows(spark, d).collect()
    assert net[2:] == (addr("x"), 2e6, 30.0, 2e6 - 30)


def test_fund_reach_by_hand(spark):
    """The fund reaches an exchange, which is not passed through, and two wallets."""
    d = write(spark, FLOWS)
    got = {r["address"]: (r["hops"], r["seeds"]) for r in graph_jobs.fund_flow_reach(spark, d).collect()}
    assert got == {addr("x"): (1, 1), addr("m"): (1, 1), addr("n"): (2, 1)}


def test_holder_balances_by_hand(spark):
    """A mint of 100, 40 of them passed on and 10 burnt; the zero address holds nothing."""
    zero = "0x" + "0" * 40
    moves = [(zero, addr("a"), "100"), (addr("a"), addr("b"), "40"), (addr("b"), zero, "10")]
    rows = [{"blockchain": "base", "contract_address": addr("tok"), "evt_tx_hash": f"0x{i:064x}", "evt_index": 0,
             "evt_block_time": t("01-20"), "evt_block_number": i, "from": a, "to": b, "value": v} for i, (a, b, v) in enumerate(moves)]
    d = write(spark, {"erc20_transfers": rows})
    got = {r["holder"]: (int(r["balance"]), r["transfers_in"], r["transfers_out"]) for r in token_jobs.token_holder_balances(spark, d).collect()}
    assert got == {addr("a"): (60, 1, 1), addr("b"): (30, 1, 1)}
