"""Values of transfers at the time they happened, and profit by first in, first out.

Scale notes: nothing here sorts all rows of a token or a wallet in one task.
Rows are dealt by token (or wallet and token) and hour or day, and one small row
per slice carries what earlier slices leave behind: the last price, or the units
still held.  So a token with a third of all transfers is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ZERO_ADDRESS

TOKEN = ["blockchain", "contract_address"]


def with_last_price(transfers: DataFrame, prices: DataFrame, time_col: str = "evt_block_time") -> DataFrame:
    """``transfers`` with price and price_minute, the token's latest price at or
    before the transfer, however old; NULL without one.

    ``prices`` has a row per token and minute (the highest counts if there are
    several).  A price is found among the rows of its own hour; the last price
    of earlier hours enters every hour that has transfers as its first row.
    """
    time = F.col(f"`{time_col}`")
    quotes = prices.groupBy(*TOKEN, "minute").agg(F.max("price").alias("price"))
    quote = F.struct("minute", "price")
    quoted = quotes.select(*TOKEN, F.date_trunc("hour", "minute").alias("_hour"), quote.alias("_quote"))
    hours = transfers.select(*TOKEN, F.date_trunc("hour", time).alias("_hour")).distinct()
    last = quoted.groupBy(*TOKEN, "_hour").agg(F.max("_quote").alias("_quote"))
    both = last.withColumn("_asks", F.lit(False)).unionByName(hours.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy(*TOKEN).orderBy(F.unix_seconds("_hour")).rangeBetween(Window.unboundedPreceding, -1)
    before = F.last("_quote", ignorenulls=True).over(earlier)
    opening = both.withColumn("_before", before).filter("_asks and _before is not null").select(*TOKEN, "_hour", F.col("_before").alias("_quote"))

    rows = transfers.select(*TOKEN, F.date_trunc("hour", time).alias("_hour"), time.alias("_time"), F.struct("*").alias("_row"))
    known = quoted.unionByName(opening).withColumn("_time", F.col("_quote.minute"))
    events = rows.unionByName(known, allowMissingColumns=True)
    upto = Window.partitionBy(*TOKEN, "_hour").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    priced = events.withColumn("_last", F.last("_quote", ignorenulls=True).over(upto)).filter("_row is not null")
    return priced.select("_row.*", F.col("_last.price").alias("price"), F.col("_last.minute").alias("price_minute"))


def wallet_legs(valued: DataFrame) -> DataFrame:
    """Two rows for each valued transfer: its receiver buys, its sender sells.

    Transfers without a value, of nothing, or from a wallet to itself are left
    out, and so is the zero address.
    """
    kept = valued.filter((F.col("amount") > 0) & F.col("amount_usd").isNotNull() & (F.col("from") != F.col("to")))
    side = lambda wallet, buys: F.struct(F.col(wallet).alias("wallet"), F.lit(buys).alias("buys"))
    legs = kept.select(*TOKEN, "evt_block_time", "evt_tx_hash", "evt_index", "amount", "amount_usd", F.explode(F.array(side("to", True), side("from", False))).alias("_s"))
    return legs.select("_s.*", *(c for c in legs.columns if c != "_s")).filter(F.col("wallet") != ZERO_ADDRESS)


def with_holdings(legs: DataFrame) -> DataFrame:
    """``legs`` with bought_before (units bought earlier) and sold (the sent units that were held).

    Holdings follow h' = max(h + amount, 0): units sent beyond those held leave
    nothing owed.  Over any stretch of transfers this has the form
    h' = max(h + a, b), so each day is summed up as (a, b), the days are chained,
    and every day starts from what its wallet held before.
    """
    wallet = ["wallet", *TOKEN]
    change = F.when(F.col("buys"), F.col("amount")).otherwise(-F.col("amount"))
    bought = F.when(F.col("buys"), F.col("amount")).otherwise(F.lit(0.0))
    order = ["evt_block_time", "evt_tx_hash", "evt_index"]
    day = Window.partitionBy(*wallet, "_day").orderBy(*order)
    now, earlier = day.rowsBetween(Window.unboundedPreceding, 0), day.rowsBetween(Window.unboundedPreceding, -1)
    rows = legs.withColumn("_day", F.to_date("evt_block_time")).withColumn("_change", change)
    rows = rows.withColumn("_sum", F.sum("_change").over(now)).withColumn("_before", F.coalesce(F.sum(bought).over(earlier), F.lit(0.0)))
    rows = rows.withColumn("_low_before", F.min("_sum").over(earlier))

    days = rows.groupBy(*wallet, "_day").agg(F.sum("_change").alias("a"), F.min("_sum").alias("_low"), F.sum(bought).alias("_day_bought"))
    days = days.withColumn("b", F.col("a") - F.col("_low"))
    chain = Window.partitionBy(*wallet).orderBy("_day")
    upto, past = chain.rowsBetween(Window.unboundedPreceding, 0), chain.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_total", F.sum("a").over(upto))
    held = F.sum("a").over(past) + F.greatest(F.lit(0.0), F.max(F.col("b") - F.col("_total")).over(past))
    opening = days.select(*wallet, "_day", F.coalesce(held, F.lit(0.0)).alias("_held"), F.coalesce(F.sum("_day_bought").over(past), F.lit(0.0)).alias("_bought"))

    joined = rows.join(opening, [*wallet, "_day"])
    before = F.col("_sum") - F.col("_change")
    had = F.greatest(F.col("_held") + before, before - F.col("_low_before"))  # the first row of a day has no low yet, which greatest skips
    sold = F.when(~F.col("buys"), F.least(F.col("amount"), F.greatest(had, F.lit(0.0)))).otherwise(F.lit(0.0))
    return joined.select(*legs.columns, (F.col("_bought") + F.col("_before")).alias("bought_before"), sold.alias("sold"))


def realised_profit(holdings: DataFrame) -> DataFrame:
    """Per wallet and token: bought_amount, sent_amount, sold_amount, proceeds_usd, cost_usd and profit_usd.

    What was sold are the oldest units bought, so their cost is that of the
    first ``sold_amount`` units, each purchase's dollars spread over its units.
    """
    wallet = ["wallet", *TOKEN]
    one = lambda condition, value: F.sum(F.when(condition, value).otherwise(F.lit(0.0)))
    totals = holdings.groupBy(*wallet).agg(
        one(F.col("buys"), F.col("amount")).alias("bought_amount"),
        one(~F.col("buys"), F.col("amount")).alias("sent_amount"),
        F.sum("sold").alias("_sold"),
        F.sum(F.col("amount_usd") * F.col("sold") / F.col("amount")).alias("proceeds_usd"),
    )
    totals = totals.withColumn("sold_amount", F.least("_sold", "bought_amount", "sent_amount")).drop("_sold")
    bought = holdings.filter("buys").join(totals.select(*wallet, "sold_amount").filter("sold_amount > 0"), wallet)
    used = F.greatest(F.lit(0.0), F.least(F.col("amount"), F.col("sold_amount") - F.col("bought_before")))
    costs = bought.groupBy(*wallet).agg(F.sum(F.col("amount_usd") * used / F.col("amount")).alias("cost_usd"))
    out = totals.join(costs, wallet, "left").withColumn("cost_usd", F.coalesce("cost_usd", F.lit(0.0)))
    amounts = ["bought_amount", "sent_amount", "sold_amount", "proceeds_usd", "cost_usd"]
    return out.select(*wallet, *amounts, F.round(F.col("proceeds_usd") - F.col("cost_usd"), 2).alias("profit_usd"))
