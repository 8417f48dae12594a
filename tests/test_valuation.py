"""Transfer values by hand, and profits against a plain queue of purchases; all transfers are made up."""

import random
from collections import defaultdict, deque
from datetime import timedelta

import pytest

from ledgerlens.functions.columns import ZERO_ADDRESS
from ledgerlens.operators import valuation
from ledgerlens.plans import valuation as jobs
from test_small_cases import addr, t, write


def transfer(i, when, token, value, sender="a", receiver="b", chain="base"):
    return {"blockchain": chain, "contract_address": addr(token), "evt_tx_hash": f"0x{i:064x}", "evt_index": i, "evt_block_time": when,
            "evt_block_number": i, "from": addr(sender), "to": addr(receiver), "value": value}


def price(token, when, price, chain="base"):
    return {"contract_address": addr(token), "blockchain": chain, "minute": when, "price": price}


def test_values_by_hand(spark):
    upper = addr("tok").upper().replace("0X", "0x")
    tables = {
        "erc20_transfers": [
            transfer(1, t("01-10", "08:59:59"), "tok", "300"),  # before any price
            transfer(2, t("01-10", "09:00:00"), "tok", "300"),  # at the minute itself
            transfer(3, t("01-10", "09:59:59"), "tok", "300"),  # a later price of the same hour does not count
            transfer(4, t("01-25", "10:00:00"), "tok", "300"),  # the last price is days old
            transfer(5, t("01-25", "10:00:00"), "tok", "300", chain="ethereum"),  # priced on another chain only
            transfer(6, t("01-25", "10:00:00"), "raw", "2" + "0" * 18),  # no metadata: 18 decimals
            transfer(7, t("01-25", "10:00:00"), "tok", None),
            transfer(8, t("01-30", "18:00:01"), "tok", "300"),  # after the reporting instant
        ],
        "minute_prices": [price("tok", t("01-10", "09:00"), 2.0), price("tok", t("01-10", "09:00"), 3.0), price("tok", t("01-10", "10:00"), 5.0),
                          price("tok", t("01-12", "23:59"), 7.0) | {"contract_address": upper}, price("raw", t("01-25", "10:00"), 0.5)],
        "token_metadata": [{"contract_address": upper, "blockchain": "base", "decimals": d} for d in (None, 2, 4, 2)],
    }
    rows = jobs.erc20_transfer_usd_values(spark, write(spark, tables)).orderBy("evt_index").collect()
    assert [(r.evt_index, r.amount, r.price, r.amount_usd) for r in rows] == [
        (1, 3.0, None, None), (2, 3.0, 3.0, 9.0), (3, 3.0, 3.0, 9.0), (4, 3.0, 7.0, 21.0), (5, 300 / 1e18, None, None), (6, 2.0, 0.5, 1.0)]


def plain_profits(rows):
    """A queue of purchases for each wallet and token."""
    held, out = defaultdict(deque), defaultdict(lambda: [0.0] * 5)
    for _, _, _, token, sender, receiver, amount, usd in sorted(rows):
        if usd is None or not amount or sender == receiver:
            continue
        if receiver != ZERO_ADDRESS:
            held[receiver, token].append([amount, usd / amount])
            out[receiver, token][0] += amount
        if sender != ZERO_ADDRESS:
            figures, left = out[sender, token], amount
            figures[1] += amount
            while left and held[sender, token]:
                first = held[sender, token][0]
                used = min(left, first[0])
                figures[2] += used
                figures[3] += used * usd / amount
                figures[4] += used * first[1]
                first[0] -= used
                left -= used
                if not first[0]:
                    held[sender, token].popleft()
    return out


def test_profits_equal_a_queue_of_purchases(spark):
    """One wallet trades far more than the others; many send more than they hold."""
    r = random.Random(6)
    wallets = ["hot"] * 6 + ["w1", "w2", "w3", ZERO_ADDRESS]
    rows = [(t("01-01") + timedelta(minutes=r.randrange(60 * 24 * 12)), f"0x{r.randrange(50):02x}", i, r.choice(["t1", "t2"]), r.choice(wallets), r.choice(wallets),
             float(r.choice([0, 1, 2, 5, 8])), r.choice([None, 1.0, 3.5, 10.0, 20.0])) for i in range(900)]
    names = "evt_block_time timestamp, evt_tx_hash string, evt_index int, contract_address string, `from` string, `to` string, amount double, amount_usd double"
    valued = spark.createDataFrame(rows, names).selectExpr("*", "'base' as blockchain").repartition(6)
    found = valuation.realised_profit(valuation.with_holdings(valuation.wallet_legs(valued))).collect()
    expected = plain_profits(rows)
    assert {(x.wallet, x.contract_address) for x in found} == set(expected)
    for x in found:
        figures = expected[x.wallet, x.contract_address]
        assert [x.bought_amount, x.sent_amount, x.sold_amount, x.proceeds_usd, x.cost_usd] == pytest.approx(figures, abs=1e-6)
        assert x.profit_usd == pytest.approx(figures[3] - figures[4], abs=0.0051)
        assert x.sold_amount <= min(x.bought_amount, x.sent_amount)
    assert any(x.sold_amount < x.sent_amount for x in found)
