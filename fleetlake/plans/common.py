"""Shared plumbing of the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import join_key


def registered_ids(registrations: DataFrame) -> DataFrame:
    """Distinct user ids that appear in registrations, whenever they registered."""
    return registrations.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def keyed(df: DataFrame) -> DataFrame:
    """The log with its ``join_key`` column appended."""
    return df.withColumn("join_key", join_key("session_id", "user_id"))


def first_registration(registrations: DataFrame) -> DataFrame:
    """Per user id: the UTC date of the earliest registration row (``reg_date``)."""
    from fleetlake.functions.columns import utc_date

    return (
        registrations.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_timestamp").alias("_first"))
        .select("user_id", utc_date("_first").alias("reg_date"))
    )
