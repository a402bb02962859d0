"""Player models: held-out discrimination, and stable, complete segments."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fleetlake.plans import models
from fleetlake.sources.logs import GameLogs
from fleetlake.sources.schemas import LOG_SCHEMAS


def _auc(scored):
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC").evaluate(scored)


def test_churn_model_ranks_later_cutoff_better_than_chance(spark, sf001):
    logs = GameLogs(spark, sf001)
    model = models.fit_churn(logs, dt.date(2026, 2, 9))
    later = dt.date(2026, 2, 18)
    held_out = (models.churn_features(logs, later)
                .join(models.churn_labels(logs.sessions, later), "user_id", "left")
                .withColumn("label", F.col("returned").isNull().cast("double")))
    assert _auc(model.transform(held_out)) > 0.6


def test_churn_probability_is_near_the_later_rate(spark, sf01):
    logs, day = GameLogs(spark, sf01), dt.date(2026, 2, 23)
    scores = models.churn_prediction(spark, sf01, as_of=day).join(
        models.churn_labels(logs.sessions, day), "user_id", "left")
    expected, real = scores.agg(F.avg("churn_probability"), F.avg(F.col("returned").isNull().cast("double"))).first()
    assert abs(expected - real) < 0.05


def test_conversion_model_on_held_out_users(spark, sf01):
    feats = models.conversion_features(GameLogs(spark, sf01)).where(F.col("reg_date") <= "2026-02-23")
    bucket = F.abs(F.hash("user_id")) % 5
    model = models._classifier(models.CONVERSION_FEATURES).fit(feats.where(bucket != 0))
    scored = model.transform(feats.where(bucket == 0)).cache()
    assert _auc(scored) > 0.7
    # Also among users who were all watched for the whole first day.
    assert _auc(scored.where("hours = 24")) > 0.7


def test_conversion_features_end_at_the_first_purchase(spark):
    # Made-up events of one user, in minutes: sessions and battles before the purchase, and one of each after it.
    at = lambda minute: dt.datetime(2026, 2, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)

    def log(name, minutes):
        rows = [{"event_uuid": f"{name}{m}", "event_timestamp": at(m), "user_id": "7", "user_is_spender": m > 200} for m in minutes]
        schema = LOG_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    logs = GameLogs(spark, "")
    logs._cache.update({name: log(name, minutes) for name, minutes in {
        "registrations": [0], "session_starts": [1, 90, 230], "battles": [2, 170, 231], "logins": [1], "iap_purchases": [200]}.items()})
    rows = models.conversion_features(logs).orderBy("hours").collect()
    assert [(r.hours, r.sessions, r.battles, r.spender_flag, r.label) for r in rows] == [(0, 0, 0, 0, 1), (1, 1, 1, 0, 1), (3, 2, 2, 0, 1)]


def test_conversion_scores_cover_every_registered_user(spark, sf001):
    logs = GameLogs(spark, sf001)
    scores = models.conversion_propensity(spark, sf001)
    assert scores.count() == logs.registrations.select("user_id").distinct().count()
    assert scores.where((F.col("conversion_probability") < 0) | (F.col("conversion_probability") > 1)).count() == 0


def test_segments_are_complete_and_stable(spark, sf001):
    a = {r.user_id: r.segment for r in models.player_segments(spark, sf001).collect()}
    b = {r.user_id: r.segment for r in models.player_segments(spark, sf001).collect()}
    users = GameLogs(spark, sf001).sessions.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    assert len(a) == users.count()
    assert a == b
    assert 2 <= len(set(a.values())) <= 5


def test_segments_accept_net_refunds(spark, odd):
    # Net-negative revenue (refunds) must not break the feature scaling.
    seg = models.player_segments(spark, odd)
    users = GameLogs(spark, odd).sessions.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    assert seg.count() == users.count()
