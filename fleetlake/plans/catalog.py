"""Permanent names for every layer table and KPI, and copies of the logs that can be shared."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.plans.layers import CLEANED, RAW, RETURNING, STAR, run_id_for, store_for
from fleetlake.plans.views import KPIS, SCHEDULED_VIEWS, daily_full_refresh
from fleetlake.sources.logs import read_log
from fleetlake.sources.schemas import FACT_TABLE, GOLD_TABLES, LOG_NAMES, USER_TABLE
from fleetlake.sources.tables import TableStore, default_root

#: What raw and cleaned tables are called after: the stem of each log's name.
STEMS = {
    "iap_purchases": "in_app_purchase_df",
    "logins": "login_df",
    "battles": "multiplayer_battle_df",
    "registrations": "new_user_df",
    "session_starts": "session_started_df",
    "ship_transactions": "ship_transaction_df",
}
#: Columns that tell who a player is.
IDENTIFYING = ["email", "user_name", "user_ingame_id", "device_id", "android_registration_id"]


def permanent_names() -> list[tuple[str, str, str, str]]:
    """Layer, permanent name, and layer and name in the table store of all 52 tables."""
    raw = [("raw", f"{STEMS[log]}_raw_dataframe", RAW, log) for log in LOG_NAMES]
    cleaned = [("cleaned", f"{STEMS[log]}_dwh", CLEANED, log) for log in LOG_NAMES]
    star = [("star", name, STAR, name) for name in (*GOLD_TABLES.values(), USER_TABLE, FACT_TABLE)]
    kpis = [("kpi", name, KPIS, name) for name in SCHEDULED_VIEWS]
    return raw + cleaned + [("cleaned", "user_id_df_dwh", CLEANED, RETURNING)] + star + kpis


def name_tables(spark: SparkSession, store: TableStore, run_id: str) -> DataFrame:
    """Give the tables of one run their permanent names in the session's current database.

    Each name is a view of the table's committed files. Replacing a view is one step, so readers see
    the old or the new contents, never a part. Returns layer, name and the rows read under the name.
    """
    database, counts = spark.catalog.currentDatabase(), None
    for layer, name, *stored in permanent_names():
        path = store.committed(*stored, run_id)["path"]
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(path).columns)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{path}`")
        rows = spark.table(f"`{database}`.`{name}`").agg(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.count(F.lit(1)).alias("row_count"))
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """The keyed hash HMAC-SHA-256 of a text, as hexadecimal digits; NULL for NULL."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def pseudonymised(log: DataFrame, secret: bytes) -> DataFrame:
    """``log`` with ``user_key`` in place of ``user_id``, and without the columns that tell who a player is."""
    key = hmac_sha256(secret, F.col("user_id")).alias("user_key")
    return log.select([key if c == "user_id" else F.col(c) for c in log.columns if c not in IDENTIFYING])


def own_secret(store: TableStore) -> str:
    """The secret that this warehouse made for itself on first use; keep its folder from those who get the copies."""
    made = store.spark.createDataFrame([(secrets.token_hex(32),)], "secret string")
    store.write(made, "secrets", "pseudonyms", "own")
    return store.read("secrets", "pseudonyms", "own").first()[0]


# Queries over a source directory.

def warehouse_catalog(spark: SparkSession, source_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Bring all layers and KPIs up to date for ``as_of`` and name them: ``layer, name, row_count``.

    The names last as long as the session's catalog: for good with a metastore, otherwise until the
    application ends. Another application then names the stored tables again without building them.
    """
    daily_full_refresh(spark, source_dir, as_of, root)
    return name_tables(spark, store_for(spark, source_dir, root), run_id_for(as_of))


def pseudonymised_logs(spark: SparkSession, source_dir: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Write shareable copies of all six logs: ``source, event_uuid, user_key`` of every row.

    Players have the same key in all logs and runs with the same ``secret``. Without one, the warehouse's own is used.
    """
    root = root or default_root(spark, source_dir)
    key = (secret or own_secret(TableStore(spark, root))).encode()
    store, run = TableStore(spark, root, source_dir), f"key-{hashlib.sha256(b'run' + key).hexdigest()[:12]}"
    store.write_all([(pseudonymised(read_log(spark, source_dir, name), key), "pseudonymised", name) for name in LOG_NAMES], run)
    out = None
    for name in LOG_NAMES:
        rows = store.read("pseudonymised", name, run).select(F.lit(name).alias("source"), "event_uuid", "user_key")
        out = rows if out is None else out.unionByName(rows)
    return out
