"""Chat formatting of logged conversations.

Logs often hold a conversation once per turn, each snapshot repeating all
turns before.  Every turn gets a rolling hash of the conversation up to it.
A conversation is redundant if its last hash is also the hash of an earlier
turn of another conversation, which then continues it; of equal conversations
the one with the smallest id stays.  Only hashes are compared; texts move once,
for the conversations that are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), n_turns and two independent 64-bit hashes of
    the conversation up to each turn.

    A turn's hash covers its position, so the exclusive or of the turns so far
    depends on their order and can be kept up by a running window.
    """
    # repeats are numbered in the order of their content, so reruns agree
    order = Window.partitionBy("conv_id").orderBy("turn", "_a", "_b")
    t = turns.select("conv_id", "turn", F.xxhash64(_text("role"), _text("text")).alias("_a"), F.xxhash64(F.lit("second"), _text("text"), _text("role")).alias("_b"))
    t = t.withColumn("position", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return t.select(
        "conv_id",
        "position",
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"),
        F.bit_xor(F.xxhash64("position", "_a")).over(so_far).alias("hash_a"),
        F.bit_xor(F.xxhash64("_b", "position")).over(so_far).alias("hash_b"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations that no other one continues or
    repeats with a smaller id."""
    prefixes = materialize(turn_prefixes(turns))
    key = ["position", "hash_a", "hash_b"]
    last = prefixes.filter("position = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.filter("position < n_turns").select(*key).distinct()
    return last.join(continued, key, "left_anti").select("conv_id", F.col("position").alias("n_turns"))


def render(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns and chat: each turn as ``<|im_start|>role``, a line
    feed, its text and ``<|im_end|>``, turns joined by line feeds."""
    role = F.coalesce(F.col("role"), F.lit("user"))
    line = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), _text("text"), F.lit("<|im_end|>"))
    t = turns.join(conversations.select(F.col("conv_id").alias("_id")), F.col("conv_id").eqNullSafe(F.col("_id")), "left_semi")
    ordered = F.array_sort(F.collect_list(F.struct("turn", line.alias("line"))))
    return t.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"), F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("chat"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``turns`` (conv_id, turn, role, text).

    Null texts are empty and a null role is the user's; rows without conv_id
    form one conversation; turns that repeat a number stand in the order of
    their content.  Other columns are ignored.
    """
    return render(turns, maximal_conversations(turns))
