"""The daily refresh: raw, cleaned and star layers, then the published KPI views.

Each layer reads only what the previous one committed (see
:class:`fleetlake.sources.tables.TableStore`), so a stopped run restarted with
the same ``run_id`` picks up where it stopped, and a finished run started
again changes nothing. The run id defaults to the ``as_of`` date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlake.functions.columns import as_date
from fleetlake.operators.fact import build_fact, gold_projection
from fleetlake.plans.cohorts import returning_user_table
from fleetlake.sources.logs import GameLogs, read_log, with_join_key
from fleetlake.sources.schemas import (
    FACT_TABLE, GOLD_TABLES, LOG_NAMES, SILVER_COLUMNS, USER_TABLE, USER_TABLE_RENAMES,
)
from fleetlake.sources.tables import TableStore, default_root

RAW, CLEANED, STAR = "raw", "cleaned", "star"
RETURNING = "returning_users"
COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def run_id_for(as_of) -> str:
    return as_date(as_of).isoformat()


def store_for(spark: SparkSession, source_dir: str, root: str | None) -> TableStore:
    return TableStore(spark, root or default_root(spark, source_dir), source_dir)


def build_raw(spark: SparkSession, source_dir: str, store: TableStore, run_id: str) -> DataFrame:
    """Land each log with its declared types and ``join_key``; one row per source."""
    rows = []
    store.write_all([(with_join_key(read_log(spark, source_dir, name)), RAW, name) for name in LOG_NAMES],
                    run_id)
    for name in LOG_NAMES:
        t = store.read(RAW, name, run_id)
        rows.append(t.agg(F.lit(name).alias("source"), F.count(F.lit(1)).alias("row_count"),
                          F.count(F.when(F.col("join_key").isNull(), 1)).alias("null_join_key_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def build_cleaned(spark: SparkSession, store: TableStore, run_id: str) -> list[tuple[str, int]]:
    """Project each raw log to its star-schema columns and derive the returning-user table."""
    raw = {name: store.read(RAW, name, run_id) for name in LOG_NAMES}
    users = (returning_user_table(raw["session_starts"].select(*SILVER_COLUMNS["session_starts"]),
                                  raw["registrations"].select(*SILVER_COLUMNS["registrations"]))
             .withColumnRenamed("user_join_key", "join_key"))
    tables = [(raw[name].select(*SILVER_COLUMNS[name]), CLEANED, name) for name in LOG_NAMES]
    recs = store.write_all(tables + [(users, CLEANED, RETURNING)], run_id)
    return [(name, recs[(CLEANED, name)]["row_count"]) for name in (*LOG_NAMES, RETURNING)]


def build_star(spark: SparkSession, store: TableStore, run_id: str) -> list[tuple[str, int]]:
    """Rename the cleaned tables into the star schema and build the session fact."""
    dims = {name: gold_projection(store.read(CLEANED, name, run_id), name) for name in LOG_NAMES}
    users = (store.read(CLEANED, RETURNING, run_id).withColumnsRenamed(USER_TABLE_RENAMES)
             .select("user_id", "user_is_spender", "user_join_key"))
    fact = build_fact(dims["session_starts"], dims["battles"], dims["iap_purchases"],
                      dims["ship_transactions"])
    tables = [(dims[name], STAR, GOLD_TABLES[name]) for name in LOG_NAMES]
    tables += [(users, STAR, USER_TABLE), (fact, STAR, FACT_TABLE)]
    recs = store.write_all(tables, run_id)
    names = [GOLD_TABLES[n] for n in LOG_NAMES] + [USER_TABLE, FACT_TABLE]
    return [(name, recs[(STAR, name)]["row_count"]) for name in names]


class StarLogs(GameLogs):
    """The six logs as seen through the star schema's dimensions.

    Columns are mapped back to their log names, so every KPI function reads the
    published star tables exactly as it reads the raw logs.
    """

    def __init__(self, spark: SparkSession, store: TableStore, run_id: str):
        super().__init__(spark, store.root)
        self.store, self.run_id = store, run_id
        self._grain = None

    def grain(self) -> DataFrame:
        """The session grain, written once per run and shared by every view that needs it.

        It is stored partitioned by session date, so a view's window reads only
        the dates it covers.
        """
        if self._grain is None:
            rec = self.store.write(super().grain(), "kpi_work", "session_grain", self.run_id,
                                   partition_by=["session_date"])
            self._grain = self.spark.read.parquet(rec["path"])
        return self._grain

    def log(self, name: str) -> DataFrame:
        if name not in self._cache:
            from fleetlake.sources.schemas import GOLD_RENAMES

            back = {new: old for old, new in GOLD_RENAMES[name].items()}
            t = self.store.read(STAR, GOLD_TABLES[name], self.run_id)
            self._cache[name] = t.select([F.col(c).alias(back.get(c, c)) for c in t.columns])
        return self._cache[name]


def _counts(spark: SparkSession, pairs: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(pairs, COUNT_SCHEMA)


def raw_tables_ingestion(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Land the six raw logs: ``source, row_count, null_join_key_count``."""
    return build_raw(spark, source_dir, store_for(spark, source_dir, root), run_id_for(as_of))


def dwh_layer_build(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Build the cleaned layer (after the raw layer, if it is not committed yet)."""
    store, run = store_for(spark, source_dir, root), run_id_for(as_of)
    build_raw(spark, source_dir, store, run)
    return _counts(spark, build_cleaned(spark, store, run))


def bi_layer_build(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Build the star schema (after the earlier layers, if not committed yet)."""
    store, run = store_for(spark, source_dir, root), run_id_for(as_of)
    build_raw(spark, source_dir, store, run)
    build_cleaned(spark, store, run)
    return _counts(spark, build_star(spark, store, run))
