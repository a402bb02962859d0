"""Readers for the six game logs.

Every reader applies the declared schema on read. The scan returns the
declared columns with their declared types: narrower stored types are widened
(an int column declared bigint reads as bigint), a declared column the file
lacks reads as NULL, and an undeclared column is never read. A stored type that
cannot become its declaration fails the scan instead of flowing on. Reading
with a known schema also skips footer inference, and pruning and pushdown work
on the declared types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.columns import join_key
from fleetlake.sources.schemas import LOG_SCHEMAS


def log_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw log from ``source_dir/name.parquet`` as its declared columns and types."""
    return spark.read.schema(LOG_SCHEMAS[name]).parquet(log_path(source_dir, name))


def missing_columns(spark: SparkSession, source_dir: str, name: str) -> list[str]:
    """Declared columns that the files of a log lack; :func:`read_log` fills them with NULL."""
    found = set(spark.read.parquet(log_path(source_dir, name)).columns)
    return [c for c in LOG_SCHEMAS[name].names if c not in found]


def with_join_key(df: DataFrame, separator: str = "") -> DataFrame:
    """Append ``join_key``: session id followed by user id (NULL if either is NULL)."""
    return df.withColumn("join_key", join_key("session_id", "user_id", separator))


@dataclass
class GameLogs:
    """Lazy handles on the six logs of one source directory.

    Nothing is read until a query runs; each property is a plain scan, so
    every query prunes columns and pushes filters into its own scan.
    """

    spark: SparkSession
    source_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def log(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_log(self.spark, self.source_dir, name)
        return self._cache[name]

    @property
    def sessions(self) -> DataFrame:
        return self.log("session_starts")

    @property
    def logins(self) -> DataFrame:
        return self.log("logins")

    @property
    def battles(self) -> DataFrame:
        return self.log("battles")

    @property
    def purchases(self) -> DataFrame:
        return self.log("iap_purchases")

    @property
    def ships(self) -> DataFrame:
        return self.log("ship_transactions")

    @property
    def registrations(self) -> DataFrame:
        return self.log("registrations")

    def grain(self) -> DataFrame:
        """Session rows with their fact fan-out factors (see ``operators.fact``)."""
        from fleetlake.operators.fact import event_key_stats, session_grain

        return session_grain(self.sessions, event_key_stats(self.battles, self.purchases, self.ships))
