"""The session fact and its fan-out factors.

The star schema's fact is every session row left-joined to all battles,
purchases and ship transactions that share its join key. A session with
``b``, ``p`` and ``t`` matches yields ``max(b,1) * max(p,1) * max(t,1)`` rows,
so a busy session multiplies into millions of rows.

:func:`build_fact` materialises that table for the star layer. The KPIs never
do: every fact sum or count is rewritten over :func:`session_grain`, one row
per session row carrying its fan-out factors, which gives the same numbers from
per-key aggregates that are partially aggregated before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import join_key, utc_date
from fleetlake.sources.schemas import GOLD_RENAMES, SILVER_COLUMNS

_COST = "decimal(18,2)"
#: Battles of one session that are joined in one task.
BUSY_SESSION = 200_000


def spread_null_key(key: Column, salt: Column) -> Column:
    """A join key whose NULLs are replaced by distinct never-matching values.

    NULL keys match nothing, but a sort-merge join still routes them all to one
    task. Prefixing a per-row salt with a control character (ids are decimal
    text, so no real key starts with it) spreads them over all partitions.
    """
    return F.coalesce(key, F.concat(F.lit("\u0001"), salt.cast("string")))


def event_key_stats(battles: DataFrame, purchases: DataFrame, ships: DataFrame) -> DataFrame:
    """Per join key: matching battle, purchase and ship rows, and the summed purchase cost.

    Also keeps what the anchored funnels need: battles with a user id and the
    earliest purchase date. The three logs are unioned as narrow projections
    and aggregated once, so each contributes one partially aggregated row per
    key and map task to the shuffle.
    """
    def part(df: DataFrame, nb, nbu, np_, nt, cost, pdate) -> DataFrame:
        return df.select(
            join_key("session_id", "user_id").alias("join_key"),
            nb.cast("bigint").alias("nb"), nbu.cast("bigint").alias("nbu"),
            np_.cast("bigint").alias("np"), nt.cast("bigint").alias("nt"),
            cost.cast(_COST).alias("cost"), pdate.alias("pdate"),
        )

    zero, none = F.lit(0), F.lit(None)
    rows = (
        part(battles, F.lit(1), F.col("user_id").isNotNull().cast("int"), zero, zero,
             none, none.cast("date"))
        .unionByName(part(purchases, zero, zero, F.lit(1), zero, F.col("usd_cost"),
                          utc_date("event_timestamp")))
        .unionByName(part(ships, zero, zero, zero, F.lit(1), none, none.cast("date")))
    )
    return (
        rows.where(F.col("join_key").isNotNull())
        .groupBy("join_key")
        .agg(
            F.sum("nb").alias("n_battles"),
            F.sum("nbu").alias("n_battles_with_user"),
            F.sum("np").alias("n_purchases"),
            F.sum("nt").alias("n_ships"),
            F.sum("cost").alias("cost_sum"),
            F.min("pdate").alias("first_purchase_date"),
        )
    )


def session_grain(sessions: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per session row, with the fan-out it has in the fact.

    Columns: ``join_key, session_id, user_id, event_uuid, event_timestamp,
    session_date, user_is_spender, b_mult, p_mult, t_mult, fact_rows,
    fact_revenue, n_purchases, n_battles_with_user, first_purchase_date``.
    ``fact_revenue`` is the purchase cost summed over the session's fact rows
    (each purchase repeated once per battle and ship row); it is NULL when the
    session has no purchase cost.
    """
    s = sessions.select(
        "session_id", "user_id", "event_uuid", "event_timestamp", "user_is_spender",
        join_key("session_id", "user_id").alias("join_key"),
    )
    s = s.withColumn("_jk", spread_null_key(F.col("join_key"), F.col("event_uuid")))
    st = stats.withColumnRenamed("join_key", "_jk")
    g = s.join(st, "_jk", "left").drop("_jk")
    b = F.greatest(F.coalesce(F.col("n_battles"), F.lit(0)), F.lit(1))
    p = F.greatest(F.coalesce(F.col("n_purchases"), F.lit(0)), F.lit(1))
    t = F.greatest(F.coalesce(F.col("n_ships"), F.lit(0)), F.lit(1))
    return g.select(
        "join_key", "session_id", "user_id", "event_uuid", "event_timestamp",
        utc_date("event_timestamp").alias("session_date"), "user_is_spender",
        b.alias("b_mult"), p.alias("p_mult"), t.alias("t_mult"),
        (b * p * t).alias("fact_rows"),
        (F.col("cost_sum") * (b * t)).alias("fact_revenue"),
        F.coalesce(F.col("n_purchases"), F.lit(0)).alias("n_purchases"),
        F.coalesce(F.col("n_battles_with_user"), F.lit(0)).alias("n_battles_with_user"),
        "first_purchase_date",
    )


def gold_projection(df: DataFrame, log: str) -> DataFrame:
    """A log (with join_key) projected to its cleaned columns and renamed to star names."""
    renames = GOLD_RENAMES[log]
    return df.select([F.col(c).alias(renames.get(c, c)) for c in SILVER_COLUMNS[log]])


def build_fact(sessions: DataFrame, battles: DataFrame, purchases: DataFrame,
               ships: DataFrame, busy: int = BUSY_SESSION) -> DataFrame:
    """The star schema's fact, materialised: 64 columns at session x event grain.

    Inputs are the star dimensions (renamed columns). Sessions are left-joined to purchases, ship
    transactions and battles, all by the same columns, so that each table is shuffled once.
    A session with more than ``busy`` battles meets them in several tasks: its battles are dealt out
    by number, and its other rows are repeated for each part. NULL keys are spread instead of landing in one task.
    Events whose key matches no session are not in the fact.
    """
    counts = battles.groupBy(F.col("multiplayer_join_key").alias("_busy")).agg(F.count(F.lit(1)).alias("_n"))
    # There can't be more of these than battles / busy, so every task gets them all.
    hot = F.broadcast(counts.where((F.col("_n") > busy) & F.col("_busy").isNotNull()).select(
        "_busy", F.ceil(F.col("_n") / busy).cast("int").alias("_parts")))
    repeated = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    dealt = F.coalesce(F.pmod(F.xxhash64("multiplayer_event_uuid"), F.col("_parts")), F.lit(0)).cast("int")

    def in_parts(df: DataFrame, key: str, part: Column) -> DataFrame:
        return df.join(hot, F.col(key) == F.col("_busy"), "left").withColumn("_part", part).drop("_busy")

    fact = in_parts(sessions, "session_android_join_key", repeated).withColumn(
        "_k", spread_null_key(F.col("session_android_join_key"), F.col("session_event_uuid")))
    for df, key, part in ((purchases, "in_app_join_key", repeated), (ships, "ship_trans_join_key", repeated),
                          (battles, "multiplayer_join_key", dealt)):
        events = in_parts(df.where(F.col(key).isNotNull()), key, part).drop("_parts").withColumn("_k", F.col(key))
        fact = fact.join(events, ["_k", "_part"], "left")
    # A busy session has battles, so a part that got none of them adds no row.
    fact = fact.where(F.col("_parts").isNull() | F.col("multiplayer_join_key").isNotNull())
    return fact.select(*sessions.columns, *battles.columns, *purchases.columns, *ships.columns)
