"""Collapsing logged snapshots of growing conversations, and rendering what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _turns(turns: DataFrame) -> DataFrame:
    """Each different turn of a conversation with two hashes of its role and text."""
    said = [F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    hashes = F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit("second"), *said).alias("h2")
    return turns.where("conv_id is not null").select("conv_id", "turn", *hashes, "role", "text")


def maximal(turns: DataFrame) -> DataFrame:
    """conv_id and ``n_turns`` of conversations that aren't the beginning of a longer one.

    A log that saves a conversation after every answer holds each of its states. Hashes of the first
    1, 2, ... turns roll on by exclusive or, and a conversation whose whole hash is that of another's
    beginning goes. Of equal conversations the smallest conv_id stays. Turns count in the order of
    ``turn`` (null first, ties in an order set by their content); repeated rows count once. Turns without
    a conv_id are left out, as nothing tells which of them belong together. Only
    hashes are shuffled, and equal ones are merged first, so a beginning that many share costs no more.
    """
    order = "partition by conv_id order by turn, h1, h2"
    new = F.expr(f"not coalesce(turn <=> lag(turn) over ({order}) and h1 = lag(h1) over ({order}) and h2 = lag(h2) over ({order}), false)")
    steps = _turns(turns).select("conv_id", "turn", "h1", "h2").withColumn("new", new).where("new").select(
        "*", F.expr(f"row_number() over ({order})").alias("n"), F.expr("count(*) over (partition by conv_id)").alias("n_turns"))
    rolled = steps.select("*", F.xxhash64("n", "h1", "h2").alias("r1"), F.xxhash64("h2", "n", "h1").alias("r2")).select(
        "conv_id", "n", "n_turns", F.expr(f"bit_xor(r1) over ({order})").alias("r1"), F.expr(f"bit_xor(r2) over ({order})").alias("r2"))
    whole = rolled.where("n = n_turns").groupBy("n", "r1", "r2").agg(F.min("conv_id").alias("conv_id"))
    begun = rolled.where("n < n_turns").select("n", "r1", "r2").distinct()
    return whole.join(begun, ["n", "r1", "r2"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns and the chat-formatted ``text`` of the given conversations.

    Every turn reads ``<|role|>``, its text and ``<|end|>`` on lines of their own. A null role is
    ``unknown``, a null text empty.
    """
    # Structs sort field by field, nulls first, as the window that numbers the turns does.
    ordered = F.sort_array(F.collect_set(F.struct("turn", "h1", "h2", "role", "text")))
    text = F.array_join(F.transform(ordered, lambda t: F.concat(
        F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(t["text"], F.lit("")), F.lit("\n<|end|>\n"))), "")
    return _turns(turns).join(conversations, "conv_id").groupBy("conv_id", "n_turns").agg(text.alias("text"))


def render_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The maximal conversations of the ``conversations`` table as training texts."""
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    return render(turns, maximal(turns))
