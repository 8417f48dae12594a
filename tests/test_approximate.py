"""Approximate jobs stay within their stated error of exact DuckDB answers at sf0.01."""

import bisect

from compare import duck, rows_of_spark
from ledgerlens.plans import approximate as ap
from ledgerlens.plans import flows

A = "TIMESTAMPTZ '2024-01-30 18:00:00+00'"


def _by_key(rows, nkey):
    return {tuple(r[:nkey]): r[nkey:] for r in rows}


def test_daily_active_within_5pct(spark, sf001):
    got = _by_key(rows_of_spark(ap.approx_daily_active_addresses(spark, sf001)), 2)
    exact = duck(sf001).execute(
        f"""SELECT blockchain, CAST(date_trunc('day', block_time) AS TIMESTAMP), count(DISTINCT lower("from"))
        FROM evm_transactions WHERE block_time <= {A} AND "from" IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    assert len(got) == len(exact)
    for chain, day, n in exact:
        assert abs(got[(chain, day)][0] - n) <= 0.05 * n


def test_token_holder_counts_within_5pct(spark, sf001):
    got = _by_key(rows_of_spark(ap.approx_token_holder_counts(spark, sf001)), 2)
    exact = duck(sf001).execute(
        f"""SELECT blockchain, lower(contract_address), count(DISTINCT lower("to")) FROM erc20_transfers
        WHERE evt_block_time <= {A} AND "to" IS NOT NULL AND lower("to") <> '0x{'0' * 40}' GROUP BY 1, 2"""
    ).fetchall()
    assert len(got) == len(exact)
    for chain, token, n in exact:
        assert abs(got[(chain, token)][0] - n) <= 0.05 * n


def _rank_ok(values_sorted, v, q, tol=0.01):
    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, v)
    hi = bisect.bisect_right(values_sorted, v)
    target = q * n
    return hi > lo and (lo - tol * n - 1 <= target <= hi + tol * n + 1)


def test_usd_quantiles_rank_error(spark, sf001):
    got = rows_of_spark(ap.approx_transfer_usd_quantiles(spark, sf001))
    con = duck(sf001)
    vals = {}
    for chain, sym, usd in con.execute(
        f"""SELECT blockchain, symbol, amount_usd FROM (
              SELECT DISTINCT ON (blockchain, tx_hash, evt_index) * FROM evm_token_transfers
              WHERE block_time <= {A} ORDER BY blockchain, tx_hash, evt_index, ingested_at)
            WHERE block_time >= {A} - INTERVAL 30 DAY AND amount_usd IS NOT NULL"""
    ).fetchall():
        vals.setdefault((chain, sym), []).append(usd)
    assert len(got) == len(vals)
    for chain, sym, n, p50, p90, p99 in got:
        v = sorted(vals[(chain, sym)])
        assert n == len(v)
        assert p50 <= p90 <= p99
        for q, x in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert _rank_ok(v, x, q)


def test_gas_price_quantiles_rank_error(spark, sf001):
    got = rows_of_spark(ap.approx_gas_price_quantiles(spark, sf001))
    vals = {}
    for chain, day, gp in duck(sf001).execute(
        f"""SELECT blockchain, CAST(date_trunc('day', block_time) AS TIMESTAMP), gas_price / 1e9 FROM (
              SELECT DISTINCT * FROM gas_fees WHERE block_time <= {A} AND block_time >= {A} - INTERVAL 90 DAY)"""
    ).fetchall():
        vals.setdefault((chain, day), []).append(gp)
    assert len(got) == len(vals)
    for chain, day, n, *ps in got:
        v = sorted(vals[(chain, day)])
        assert n == len(v)
        for q, x in zip((0.5, 0.9, 0.99), ps):
            assert _rank_ok(v, x, q)


def test_top_senders_heavy_hitters(spark, sf001):
    got = {(c, a): n for c, a, n in rows_of_spark(ap.approx_top_senders(spark, sf001))}
    rows = duck(sf001).execute(
        f"""SELECT blockchain, lower("from"), count(*), sum(count(*)) OVER (PARTITION BY blockchain)
        FROM evm_transactions WHERE block_time <= {A} AND block_time >= {A} - INTERVAL 30 DAY AND "from" IS NOT NULL
        GROUP BY 1, 2"""
    ).fetchall()
    assert got
    for chain, addr, n, total in rows:
        if n > 0.01 * total:
            assert abs(got[(chain, addr)] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert (chain, addr) not in got


def test_new_addresses_by_month(spark, sf001):
    got = _by_key(rows_of_spark(ap.approx_new_addresses_by_month(spark, sf001)), 2)
    exact = duck(sf001).execute(
        f"""WITH t AS (SELECT blockchain, lower("from") AS s, block_time FROM evm_transactions
                     WHERE block_time <= {A} AND "from" IS NOT NULL),
        a AS (SELECT blockchain, CAST(date_trunc('month', block_time) AS TIMESTAMP) AS m, count(DISTINCT s) AS n FROM t GROUP BY 1, 2),
        f AS (SELECT blockchain, CAST(date_trunc('month', min(block_time)) AS TIMESTAMP) AS m FROM t GROUP BY blockchain, s),
        nf AS (SELECT blockchain, m, count(*) AS n FROM f GROUP BY 1, 2)
        SELECT a.blockchain, a.m, a.n, coalesce(nf.n, 0) FROM a LEFT JOIN nf USING (blockchain, m)"""
    ).fetchall()
    assert len(got) == len(exact)
    for chain, m, n, new in exact:
        s_est, n_est = got[(chain, m)]
        assert abs(s_est - n) <= 0.05 * n
        assert abs(n_est - new) <= 0.05 * max(new, 1)


def test_sample_is_reproducible_and_near_rate(spark, sf001):
    a = flows.sample_token_transfers(spark, sf001, rate=0.2)
    b = flows.sample_token_transfers(spark, sf001, rate=0.2).repartition(3)
    ra, rb = sorted(rows_of_spark(a), key=repr), sorted(rows_of_spark(b), key=repr)
    assert ra == rb
    total = duck(sf001).execute(
        "SELECT count(DISTINCT (blockchain, tx_hash, evt_index)) FROM evm_token_transfers"
    ).fetchone()[0]
    assert 0.15 * total <= len(ra) <= 0.25 * total
    keys = {(r[0], r[1], r[2]) for r in ra}
    assert len(keys) == len(ra)
