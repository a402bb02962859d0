"""What sets players apart: accounts that no human plays, and the ships a player may want next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import stored
from fleetlake.sources.logs import GameLogs

#: Accounts are suspected if they play this many times as much as all but one in twenty, after weighting
#: their battles by up to the same factor for play that looks automatic.
EXCESS, USUAL = 5.0, 0.95
TRAITS = ["battles_per_session", "most_in_an_hour", "hours_without_break"]
#: Ships recommended to each player, and how strongly chance companions of rare ships are discounted.
RECOMMENDED, SHRINKAGE = 5, 20.0


def play_traits(battles: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per account: battles (repeated deliveries count once) per session, in its busiest hour, and its longest run of hours.

    Battles are counted by hour first, so a very busy account is a few hundred rows in the windows.
    """
    events = battles.where(F.col("user_id").isNotNull()).groupBy("user_id", "event_uuid").agg(F.min("event_timestamp").alias("at"))
    hours = events.groupBy("user_id", F.floor(F.unix_seconds("at") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    runs = hours.withColumn("run", F.expr("hour - row_number() over (partition by user_id order by hour)"))
    runs = runs.groupBy("user_id", "run").agg(F.count(F.lit(1)).alias("hours"), F.sum("n").alias("n"), F.max("n").alias("most"))
    played = runs.groupBy("user_id").agg(F.sum("n").alias("battle_count"), F.max("most").alias("most_in_an_hour"),
                                         F.max("hours").alias("hours_without_break"))
    started = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count_distinct("session_id").alias("sessions"))
    return played.join(started, "user_id", "left").select(
        "user_id", "battle_count", "most_in_an_hour", "hours_without_break",
        (F.col("battle_count") / F.greatest("sessions", F.lit(1))).alias("battles_per_session"))


def suspicion(traits: DataFrame) -> DataFrame:
    """Per account: battles, a score from 0 to 1, and whether it is to be kept out of KPIs.

    Each trait is ranked among all accounts, by percentiles. An account with a mean rank of r counts
    ``EXCESS ** r`` times its battles. The score compares that with the limit; at 0.5 they are equal. At
    most one account in twenty can exceed the limit, as the ``USUAL`` share of accounts sets it.
    """
    percentiles = [F.percentile_approx(c, [i / 100 for i in range(1, 100)], 10_000) for c in TRAITS]
    usual, *cuts = traits.agg(F.percentile_approx("battle_count", USUAL, 10_000), *percentiles).first()
    passed = lambda trait, cuts: F.size(F.filter(F.array(*map(F.lit, cuts or [])), lambda cut: cut < F.col(trait)))
    rank = sum(map(passed, TRAITS, cuts)) / (99 * len(TRAITS))
    excess = F.col("battle_count") * F.pow(F.lit(EXCESS), rank) / (EXCESS * F.lit(usual or 1))
    return traits.withColumn("excess", excess).select(
        "user_id", "battle_count", (F.col("excess") / (1 + F.col("excess"))).alias("suspicion_score"),
        (F.col("excess") > 1).alias("is_suspected"))


def own_ships(ships: DataFrame, battles: DataFrame) -> DataFrame:
    """Per player: the different ships that they acquired, sold or played."""
    pairs = ships.select("user_id", "ship_id").unionByName(battles.select("user_id", "ship_id"))
    return pairs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set("ship_id").alias("ships"))


def _held(players: pd.DataFrame, place: dict[str, int]) -> np.ndarray:
    """A row a player with 1 for each ship they have."""
    held = np.zeros((len(players), len(place)))
    for row, ships in zip(held, players["ships"]):
        row[[place[s] for s in ships if s in place]] = 1
    return held


def recommend_ships(owned: DataFrame, ships: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """The ``count`` ships that each player is most likely to acquire next, of those they don't have.

    What players have in common is learned by a linear model that predicts each ship from all others. It
    needs only how many players have both of two ships, which every task adds up for its players. Memory
    grows with the square of the number of ships in the game, not with its players. Players without any
    ship get the most common ones.
    """
    catalogue = sorted(r[0] for r in ships.select("ship_id").where("ship_id is not null").distinct().collect())
    place = {ship: i for i, ship in enumerate(catalogue)}

    def added_up(players: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((len(place), len(place)))
        for part in players:
            held = _held(part, place)
            both += held.T @ held
        a, b = np.nonzero(both)
        yield pd.DataFrame({"a": a, "b": b, "n": both[a, b]})

    together = np.zeros((len(place), len(place)))
    for a, b, n in owned.mapInPandas(added_up, "a int, b int, n double").groupBy("a", "b").agg(F.sum("n")).collect():
        together[a, b] = n
    inverse = np.linalg.inv(together + SHRINKAGE * np.eye(len(place)))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    common = np.diag(together) / max(together.max(initial=0), 1) * 1e-3  # decides where players have nothing in common

    def ranked(players: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in players:
            held = _held(part, place)
            scores = np.where(held > 0, -np.inf, held @ weights + common)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            row, rank = np.nonzero(np.isfinite(np.take_along_axis(scores, best, 1)))
            ship = best[row, rank]
            yield pd.DataFrame({"user_id": part["user_id"].to_numpy()[row], "rank": rank + 1,
                                "ship_id": np.array(catalogue, object)[ship], "score": scores[row, ship]})

    return owned.mapInPandas(ranked, "user_id string, rank long, ship_id string, score double")


# Queries over a source directory.

def bot_account_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return suspicion(stored(play_traits(logs.battles, logs.sessions)))


def ship_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    logs = GameLogs(spark, source_dir)
    return recommend_ships(own_ships(logs.ships, logs.battles), logs.ships)
