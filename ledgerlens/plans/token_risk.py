"""Signs that a token is risky: imitated symbols, insiders that hold it, ownership in few hands, and volume that moves in circles."""

from __future__ import annotations

import unicodedata
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions.columns import ZERO_ADDRESS, wei_to_double
from ledgerlens.functions.timeutil import DEFAULT_AS_OF, day_of, to_utc
from ledgerlens.operators.graph import edges_on_cycles
from ledgerlens.operators.joins import join_small
from ledgerlens.plans.chain_activity import first_funding
from ledgerlens.plans.flows import HUB_CATEGORIES, labelled_addresses
from ledgerlens.session import materialize, prepare
from ledgerlens.sources.tables import load

TOKEN = ["blockchain", "contract_address"]

#: Share of all that a holder received below which its balance is rounding.
ROUNDING = 1e-9

#: Largest balances whose share is reported.
TOP = 10

#: Groups of slices whose balances are put in order together, since most slices are small.
SLICE_GROUPS = 1024

#: Balances times days that are looked at together.
CELLS_AT_ONCE = 1 << 18


@F.pandas_udf(StringType())
def plain_symbol(symbols: pd.Series) -> pd.Series:
    """Symbols as a reader sees them: one form for full-width and styled
    letters, lowercase, without white space and invisible characters."""

    def seen(symbol: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFKC", symbol).lower() if not c.isspace() and unicodedata.category(c) != "Cf")

    return symbols.map(seen, na_action="ignore")


def copycat_tokens(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Tokens whose symbol reads like that of an older token.

    A token is an address, whatever its chains, created with its earliest
    creation.  Of the tokens that share a symbol the oldest is the original; the
    others are returned as copies.
    """
    prepare(spark)
    creations = load(spark, data_dir, "contract_creations", to_utc(as_of), ["address", "from", "block_time", "tx_hash"])
    created = creations.groupBy(F.col("address").alias("contract_address")).agg(F.min(F.struct("block_time", "tx_hash", "from")).alias("c"))
    metadata = load(spark, data_dir, "token_metadata", None, ["contract_address", "symbol"])
    symbols = metadata.filter("symbol is not null").distinct().select("contract_address", plain_symbol("symbol").alias("plain_symbol"))
    tokens = symbols.filter("plain_symbol != ''").distinct().join(created, "contract_address")
    tokens = tokens.select("contract_address", "plain_symbol", F.col("c.block_time").alias("created_at"), F.col("c.from").alias("deployer"))
    originals = tokens.groupBy("plain_symbol").agg(F.min(F.struct("created_at", "contract_address")).alias("o"))
    copies = tokens.join(originals, "plain_symbol").filter("contract_address != o.contract_address")
    return copies.select("contract_address", "plain_symbol", "created_at", "deployer", F.col("o.contract_address").alias("original_address"), F.col("o.created_at").alias("original_created_at"))


def transfer_legs(erc20: DataFrame, *columns: str) -> DataFrame:
    """A row for each holder that a transfer with a value touches: holder, change and received."""
    value = wei_to_double("value")
    leg = lambda holder, change, received: F.struct(F.col(holder).alias("holder"), change.alias("change"), received.alias("received"))
    legs = erc20.filter(value.isNotNull()).select(*TOKEN, *columns, F.explode(F.array(leg("to", value, value), leg("from", -value, F.lit(0.0)))).alias("_l"))
    return legs.select(*TOKEN, *columns, "_l.*").filter(F.col("holder") != ZERO_ADDRESS)


def token_insider_holdings(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """What a token's deployer, and the wallets that the deployer funded first, hold of it.

    Only deployed tokens are summed up, and of all first fundings only those by
    a deployer are compared with the holders.
    """
    prepare(spark)
    as_of = to_utc(as_of)
    creations = load(spark, data_dir, "contract_creations", as_of, ["blockchain", "address", "from", "block_time", "tx_hash"])
    first = F.min(F.struct("block_time", "tx_hash", "from")).alias("c")
    deployed = creations.groupBy("blockchain", F.col("address").alias("contract_address")).agg(first).select(*TOKEN, F.col("c.from").alias("deployer"))
    transfers = load(spark, data_dir, "erc20_transfers", as_of, [*TOKEN, "from", "to", "value"], where=F.col("value").isNotNull())
    ours = join_small(transfers, deployed, TOKEN)
    balances = transfer_legs(ours, "deployer").groupBy(*TOKEN, "deployer", "holder").agg(F.sum("change").alias("balance"), F.sum("received").alias("received"))
    holders = balances.filter(F.col("balance") > F.col("received") * ROUNDING)

    funding = first_funding(load(spark, data_dir, "native_transfers", as_of, ["tx_hash", "trace_index", "tx_block_time", "from", "to", "value"]))
    funded = join_small(funding.select(F.col("funder").alias("deployer"), F.col("address").alias("holder")), deployed.select("deployer").distinct(), "deployer", "left_semi")
    marked = join_small(holders, funded.withColumn("funded", F.lit(True)), ["deployer", "holder"], "left")
    own = F.col("holder") == F.col("deployer")
    insider = own | F.coalesce("funded", F.lit(False))
    held = marked.groupBy(*TOKEN).agg(
        F.count(F.when(insider, 1)).alias("insiders"), F.sum("balance").alias("all"),
        F.sum(F.when(own, F.col("balance")).otherwise(0.0)).alias("own"), F.sum(F.when(insider, F.col("balance")).otherwise(0.0)).alias("inside"),
    )
    tokens = ours.select(*TOKEN, "deployer").distinct().join(held, TOKEN, "left")
    return tokens.select(
        "blockchain", F.col("contract_address").alias("token_address"), "deployer", F.coalesce("insiders", F.lit(0)).alias("insiders_holding"),
        (F.col("own") * 100 / F.col("all")).alias("deployer_share_pct"), (F.col("inside") * 100 / F.col("all")).alias("insider_share_pct"),
    )


def _end_of_days(day: np.ndarray, balance: np.ndarray, sign: np.ndarray) -> tuple[np.ndarray, ...]:
    """The balances of one slice at the end of each day with a change; ``day`` is in order.

    Returns per day the first of its changes, the number and sum of the
    balances, the sum of each times its rank from below, and how many are among
    the largest; then these largest, day by day.
    """
    values, at = np.unique(balance, return_inverse=True)
    first = np.flatnonzero(np.diff(day, prepend=day[0] - 1))
    ends, turn = np.append(first, len(day)), np.repeat(np.arange(len(first)), np.diff(first, append=len(day)))
    held, found = np.zeros((1, len(values)), np.int64), []
    days = max(1, CELLS_AT_ONCE // len(values))
    for a in range(0, len(first), days):
        b = min(a + days, len(first))
        today = slice(ends[a], ends[b])
        changed = np.zeros((b - a, len(values)), np.int64)
        np.add.at(changed, (turn[today] - a, at[today]), sign[today])
        changed[0] += held[-1]
        held = changed.cumsum(axis=0)
        upto = held.cumsum(axis=1)
        ranked = (values * (held * (upto - held) + held * (held + 1) / 2)).sum(axis=1)
        largest = np.clip(TOP - (upto[:, -1:] - upto), 0, held)
        top = np.repeat(np.broadcast_to(values, held.shape).ravel(), largest.ravel())
        found.append((upto[:, -1], (values * held).sum(axis=1), ranked, largest.sum(axis=1), top))
    return first, *map(np.concatenate, zip(*found, strict=True))


def _slice_states(changes: pa.Table) -> pa.Table:
    """The balances of each slice at the end of each day with a change.

    ``changes`` has the slice's token and number, a day, a balance and +1 where
    it appears or -1 where it ends.  holders and total are the number and sum of
    the balances, ranked is the sum of each times its rank from below, and top
    has the largest.
    """
    changes = changes.combine_chunks()
    code = lambda c: pc.dictionary_encode(changes[c], null_encoding="encode").combine_chunks().indices.to_numpy()
    day = changes["day"].cast(pa.int64()).to_numpy()
    names = np.stack([code(c) for c in (*TOKEN, "slice")])
    order = np.lexsort((day, *names))
    names, day = names[:, order], day[order]
    balance, sign = (changes[c].to_numpy()[order] for c in ("balance", "sign"))
    starts = np.flatnonzero(np.append(True, (names[:, 1:] != names[:, :-1]).any(axis=0)))
    parts = []
    for a, b in zip(starts, [*starts[1:], len(day)], strict=True):
        first, *figures = _end_of_days(day[a:b], balance[a:b], sign[a:b])
        parts.append((first + a, *figures))
    first, holders, total, ranked, n_top, top = map(np.concatenate, zip(*parts, strict=True))
    states = changes.select(["day", *TOKEN, "slice"]).take(pa.array(order[first]))
    tops = pa.ListArray.from_arrays(pa.array(np.append(0, n_top.cumsum()), pa.int32()), pa.array(top))
    columns = {"holders": pa.array(holders), "total": pa.array(total), "ranked": pa.array(ranked), "top": tops}
    return pa.table({c: states[c] for c in states.column_names} | columns)


def token_holder_concentration_daily(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Gini coefficient and share of the ten largest holders per token and day with transfers.

    Only changes are kept: a balance appears on the day it is reached and ends
    on the day of the holder's next change, so there is no row per holder and
    day.  The balances of a token are dealt to slices by their size (one per
    doubling), and each slice keeps its own in order.  A balance's rank is its
    rank in its slice plus the number of balances in the slices below, so the
    few figures of each slice give the exact coefficient of the token.
    """
    prepare(spark)
    transfers = load(spark, data_dir, "erc20_transfers", to_utc(as_of), [*TOKEN, "evt_block_time", "from", "to", "value"], where=F.col("value").isNotNull())
    transfers = transfers.withColumn("day", day_of("evt_block_time"))
    daily = transfer_legs(transfers, "day").groupBy(*TOKEN, "holder", "day").agg(F.sum("change").alias("change"), F.sum("received").alias("received"))
    holder = Window.partitionBy(*TOKEN, "holder").orderBy("day")
    standing = daily.select(*TOKEN, "day", F.lead("day").over(holder).alias("until"), F.sum("change").over(holder).alias("balance"), F.sum("received").over(holder).alias("received"))
    standing = standing.filter(F.col("balance") > F.col("received") * ROUNDING)
    change = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign"))
    changes = standing.select(*TOKEN, F.floor(F.log2("balance")).cast("int").alias("slice"), "balance", F.explode(F.array(change("day", 1), change("until", -1))).alias("_c"))
    changes = changes.select(*TOKEN, "slice", "balance", "_c.*").filter("day is not null")
    schema = "day timestamp, blockchain string, contract_address string, slice int, holders long, total double, ranked double, top array<double>"
    group = F.pmod(F.xxhash64(*TOKEN, "slice"), F.lit(SLICE_GROUPS)).alias("group")
    states = materialize(changes.groupBy(group).applyInArrow(_slice_states, schema))

    days = transfers.select(*TOKEN, "day").distinct()
    asked = days.join(states.select(*TOKEN, "slice").distinct(), TOKEN, "left").withColumn("asked", F.lit(True))
    known = states.select(*TOKEN, "slice", "day", F.struct("holders", "total", "ranked", "top").alias("s"))
    each = asked.unionByName(known, allowMissingColumns=True)
    each = each.withColumn("s", F.last("s", ignorenulls=True).over(Window.partitionBy(*TOKEN, "slice").orderBy("day"))).filter("asked")
    each = each.withColumn("s", F.when(F.col("s.holders") > 0, F.col("s")))  # days without holders stay
    below = F.sum("s.holders").over(Window.partitionBy(*TOKEN, "day").orderBy("slice")) - F.col("s.holders")
    whole = each.withColumn("ranked", F.col("s.ranked") + below * F.col("s.total")).groupBy(*TOKEN, "day").agg(
        F.sum("s.holders").alias("n"), F.sum("s.total").alias("total"), F.sum("ranked").alias("ranked"), F.flatten(F.collect_list("s.top")).alias("top")
    )
    largest = F.aggregate(F.slice(F.sort_array("top", asc=False), 1, TOP), F.lit(0.0), lambda a, b: a + b)
    gini = (2 * F.col("ranked") - (F.col("n") + 1) * F.col("total")) / (F.col("n") * F.col("total"))
    return whole.select(
        *TOKEN, "day", F.coalesce("n", F.lit(0)).alias("holders"), F.round(gini, 9).alias("gini"), (largest * 100 / F.col("total")).alias("top10_share_pct")
    )


def wash_traded_volume_daily(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How much of each token's daily volume only moves in circles between wallets.

    A transfer is circular if the token's transfers of that day also lead from
    its receiver back to its sender, in any order of time, without passing
    through exchanges, bridges, bots, token contracts or the zero address.
    Transfers are summed by pair of wallets first, so a pair that trades all day
    is one edge.
    """
    prepare(spark)
    columns = ["blockchain", "tx_hash", "evt_index", "block_time", "contract_address", "from", "to", "amount_usd"]
    transfers = load(spark, data_dir, "evm_token_transfers", to_utc(as_of), columns, dedupe=True)
    pairs = transfers.groupBy(*TOKEN, day_of("block_time").alias("day"), "from", "to").agg(
        F.count(F.lit(1)).alias("transfers"), F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("usd")
    )
    hubs = labelled_addresses(load(spark, data_dir, "address_labels", None, ["address", "category"]), HUB_CATEGORIES)
    hubs = hubs.unionByName(spark.range(1).select(F.lit(ZERO_ADDRESS).alias("address"))).distinct()
    for side in ("from", "to"):
        pairs = join_small(pairs, hubs.select(F.col("address").alias(side), F.lit(True).alias(f"_{side}_hub")), side, "left")
    wallet = lambda side: F.concat_ws(" ", *TOKEN, F.unix_date(F.to_date("day")), side)
    between = F.col("_from_hub").isNull() & F.col("_to_hub").isNull() & F.col("from").isNotNull() & F.col("to").isNotNull()
    pairs = materialize(pairs.withColumns({"src": F.when(between, wallet("from")), "dst": F.when(between, wallet("to"))}))

    circles = edges_on_cycles(pairs.filter("src is not null").select("src", "dst")).withColumn("_circle", F.lit(True))
    circular = F.coalesce(F.col("_circle"), F.col("src") == F.col("dst"), F.lit(False))
    pairs = pairs.join(circles, ["src", "dst"], "left").withColumn("circular", circular)
    token_day = [*TOKEN, "day"]
    of_circles = lambda value: F.sum(F.when(F.col("circular"), F.col(value)).otherwise(F.lit(0)))
    volumes = pairs.groupBy(*token_day).agg(
        F.sum("transfers").alias("transfers"), F.sum("usd").alias("volume_usd"),
        of_circles("transfers").alias("circular_transfers"), of_circles("usd").alias("circular_usd"),
    )
    members = pairs.filter("circular").select(*token_day, F.explode(F.array("from", "to")).alias("wallet")).distinct()
    members = members.groupBy(*token_day).agg(F.count(F.lit(1)).alias("circular_wallets"))
    return volumes.join(members, token_day, "left").fillna(0, ["circular_wallets"])
