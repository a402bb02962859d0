"""Player models: churn risk, first-purchase propensity and behavioural segments.

Features are per-user aggregates over the logs (one ``groupBy`` per log, then
joins on the user id), so they scale with the number of users, not events.
Models are Spark MLlib pipelines fitted on the cluster. A supervised model is
trained at an earlier cutoff whose outcome is already observed in the logs,
then applied at ``as_of``. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.columns import as_date, count_if, folded_lower, is_true, utc_date
from fleetlake.plans.cohorts import purchase_events
from fleetlake.session import stored
from fleetlake.sources.logs import GameLogs

#: All look back at most seven days, so that the training and the scoring date see equally much history.
CHURN_FEATURES = ["sessions_7", "sessions_2", "active_days_7", "days_since_last", "battles_7", "battles_2",
                  "purchases_7", "revenue_7", "failed_logins_7"]
CONVERSION_FEATURES = ["sessions", "battles", "logins", "failed_logins", "maps", "level", "spender_flag",
                       "is_ios", "is_android", "hours", "battles_per_hour"]
#: Hours after registration at which users who haven't bought yet are looked at. Buyers and others have
#: then been watched equally long, so the length of their history can't hint at the outcome.
MOMENTS = [0, 1, 3, 6, 12, 24]
SEGMENT_FEATURES = ["active_days", "sessions", "battles", "battles_per_session", "purchases",
                    "revenue", "ships_bought", "ships_sold", "distinct_ships"]


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("d", utc_date("event_timestamp"))


def _between(lo: dt.date, hi: dt.date):
    return F.col("d").between(F.lit(lo), F.lit(hi))


def churn_features(logs: GameLogs, cutoff: dt.date) -> DataFrame:
    """Per user active in the 7 days up to ``cutoff``: what they did in these days."""
    week, last_two = _between(cutoff - dt.timedelta(days=6), cutoff), _between(cutoff - dt.timedelta(days=1), cutoff)

    def recent(df: DataFrame) -> DataFrame:
        return _dated(df.where(F.col("user_id").isNotNull())).where(week)

    out = recent(logs.sessions).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions_7"),
        count_if(last_two).alias("sessions_2"),
        F.count_distinct("d").alias("active_days_7"),
        F.datediff(F.lit(cutoff), F.max("d")).alias("days_since_last"))
    battles = recent(logs.battles).groupBy("user_id").agg(
        F.count_distinct("event_uuid").alias("battles_7"),
        F.count_distinct(F.when(last_two, F.col("event_uuid"))).alias("battles_2"))
    purchases = purchase_events(recent(logs.purchases)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases_7"), F.sum("usd_cost").alias("revenue_7"))
    logins = recent(logs.logins).groupBy("user_id").agg(
        count_if(F.col("login_successful") == F.lit(False)).alias("failed_logins_7"))
    for part in (battles, purchases, logins):
        out = out.join(part, "user_id", "left")
    return out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                                   for c in CHURN_FEATURES])


def churn_labels(sessions: DataFrame, cutoff: dt.date, horizon: int = 7) -> DataFrame:
    """Users seen again (``returned``) in the ``horizon`` days after ``cutoff``; the rest churned."""
    later = (_dated(sessions.where(F.col("user_id").isNotNull()))
             .where(_between(cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=horizon)))
             .select("user_id").distinct().withColumn("returned", F.lit(True)))
    return later


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def _positive_probability() -> F.Column:
    return vector_to_array("probability")[1]


def fit_churn(logs: GameLogs, cutoff: dt.date, horizon: int = 7):
    """A churn model fitted at ``cutoff``: features then, label from the next ``horizon`` days."""
    train = (churn_features(logs, cutoff)
             .join(churn_labels(logs.sessions, cutoff, horizon), "user_id", "left")
             .withColumn("label", F.col("returned").isNull().cast("double")))
    return _classifier(CHURN_FEATURES).fit(train)


def churn_scores(logs: GameLogs, as_of, horizon: int = 7, threshold: float = 0.5) -> DataFrame:
    """Per user active in the last 7 days: probability of no session in the next ``horizon`` days."""
    end = as_date(as_of)
    # The latest date whose outcome is known by now.
    model = fit_churn(logs, end - dt.timedelta(days=horizon), horizon)
    scored = model.transform(churn_features(logs, end))
    p = _positive_probability()
    return scored.select("user_id", p.alias("churn_probability"), (p >= threshold).alias("predicted_churn"))


def conversion_features(logs: GameLogs, moments: list[int] = MOMENTS) -> DataFrame:
    """Per registered user and moment: what they did up to then, and whether they bought later, within 7 days.

    ``moments`` are hours after registration. Users are left out of the moments after their first purchase;
    the first moment has all of them. ``converted`` tells whether they bought within 7 days at all.
    """
    paid = logs.purchases.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("event_timestamp").alias("paid_at"))
    users = logs.registrations.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("event_timestamp").alias("registered_at")).join(paid, "user_id", "left").select(
        "user_id", "registered_at", "paid_at", utc_date("registered_at").alias("reg_date"), utc_date("paid_at").alias("paid_date"),
        F.explode(F.array(*map(F.lit, moments))).alias("hours"))
    until = F.col("registered_at") + F.make_dt_interval(hours=F.col("hours"))
    users = users.withColumn("until", until).where((F.col("hours") == moments[0]) | F.col("paid_at").isNull() | (F.col("paid_at") >= F.col("until")))
    key = ["user_id", "hours"]

    def early(df: DataFrame) -> DataFrame:
        seen = df.join(users.select(*key, "until"), "user_id").where(F.col("event_timestamp") < F.col("until"))
        return seen.groupBy(*key)

    sessions = early(logs.sessions).agg(
        F.count(F.lit(1)).alias("sessions"), F.max("user_level").alias("level"),
        F.max(is_true("user_is_spender").cast("int")).alias("spender_flag"),
        F.max((folded_lower("platform") == "ios").cast("int")).alias("is_ios"),
        F.max((folded_lower("platform") == "android").cast("int")).alias("is_android"))
    battles = early(logs.battles).agg(
        F.count_distinct("event_uuid").alias("battles"), F.count_distinct("map_name").alias("maps"))
    logins = early(logs.logins).agg(
        F.count_distinct("event_uuid").alias("logins"),
        count_if(F.col("login_successful") == F.lit(False)).alias("failed_logins"))
    out = users
    for part in (sessions, battles, logins):
        out = out.join(part, key, "left")
    out = out.withColumn("battles_per_hour", F.col("battles") / F.greatest("hours", F.lit(1)))
    bought = F.coalesce(F.col("paid_date").between(F.col("reg_date"), F.date_add("reg_date", 6)), F.lit(False))
    return out.select("user_id", "reg_date",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in CONVERSION_FEATURES],
                      bought.alias("converted"), (bought & (F.col("paid_at") >= F.col("until"))).cast("double").alias("label"))


def conversion_scores(logs: GameLogs, as_of) -> DataFrame:
    """Per registered user: probability of a first purchase within 7 days of registering.

    The model is fitted on users whose 7-day window has closed by ``as_of``. A user's score is that of the last
    moment of their first day before they bought. ``converted_within_7_days`` is the observed outcome where
    known, NULL otherwise.
    """
    end = as_date(as_of)
    feats = stored(conversion_features(logs).where(F.col("reg_date") <= F.lit(end)))
    closed = F.col("reg_date") <= F.lit(end - dt.timedelta(days=7))
    model = _classifier(CONVERSION_FEATURES).fit(feats.where(closed))
    scored = model.transform(feats).withColumn("probability", _positive_probability())
    return scored.groupBy("user_id", F.col("reg_date").alias("registration_date")).agg(
        F.max_by("probability", "hours").alias("conversion_probability"),
        F.max(F.when(closed, F.col("converted"))).alias("converted_within_7_days"))


def segment_features(logs: GameLogs) -> DataFrame:
    """Per session user over all time: activity, battles, spending and ship use."""
    s = (_dated(logs.sessions.where(F.col("user_id").isNotNull())).groupBy("user_id")
         .agg(F.count_distinct("d").alias("active_days"), F.count_distinct("session_id").alias("sessions")))
    b = (logs.battles.where(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count_distinct("event_uuid").alias("battles")))
    p = (purchase_events(logs.purchases.where(F.col("user_id").isNotNull())).groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("purchases"),
              F.coalesce(F.sum("usd_cost"), F.lit(0)).cast("double").alias("revenue")))
    t = (logs.ships.where(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(F.count_distinct(F.when(F.col("sc_amount") < 0, F.col("event_uuid"))).alias("ships_bought"),
              F.count_distinct(F.when(F.col("sc_amount") > 0, F.col("event_uuid"))).alias("ships_sold"),
              F.count_distinct("ship_name").alias("distinct_ships")))
    out = s.join(b, "user_id", "left").join(p, "user_id", "left").join(t, "user_id", "left")
    out = out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
                                  for c in SEGMENT_FEATURES if c != "battles_per_session"])
    return out.withColumn("battles_per_session", F.col("battles") / F.greatest(F.col("sessions"), F.lit(1.0)))


def segments(logs: GameLogs, k: int = 5, seed: int = 42) -> DataFrame:
    """K-means segments over log-scaled, standardised behaviour features.

    The scaling is a signed ``log1p`` so that net refunds (negative revenue)
    stay defined.
    """
    feats = segment_features(logs)
    logged = feats.select("user_id", *feats.columns[1:],
                          *[(F.signum(F.col(c)) * F.log1p(F.abs(F.col(c)))).alias(f"log_{c}")
                            for c in SEGMENT_FEATURES])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in SEGMENT_FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])
    # k-means|| seeds per partition, so fix the partitioning and the row order:
    # the same input then gives the same segments.
    parts = int(logged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    logged = logged.repartition(parts, "user_id").sortWithinPartitions("user_id")
    model = pipeline.fit(logged)
    return model.transform(logged).select("user_id", F.col("segment").cast("bigint"), *SEGMENT_FEATURES)


# Queries over a source directory.

def churn_prediction(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return churn_scores(GameLogs(spark, source_dir), as_of)


def conversion_propensity(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return conversion_scores(GameLogs(spark, source_dir), as_of)


def player_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments(GameLogs(spark, source_dir))
