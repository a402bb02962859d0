"""Permanent names outlive the session that made them, and shared copies don't tell who a player is."""

import hmac
import os

from pyspark.sql import functions as F

from fleetlake.plans import catalog
from fleetlake.sources.logs import GameLogs, read_log
from fleetlake.sources.schemas import LOG_NAMES
from fleetlake.sources.tables import TableStore


def test_names_are_read_by_other_sessions_and_follow_the_logs(spark, odd, scratch_dir):
    source, root = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "tables")
    os.makedirs(source)
    for name in LOG_NAMES:
        log = read_log(spark, odd, name)
        (log.limit(100) if name == "logins" else log).write.parquet(f"{source}/{name}.parquet")
    first = {r["name"]: (r.layer, r.row_count) for r in catalog.warehouse_catalog(spark, source, root=root).collect()}
    assert len(first) == 52 and first["login_df_raw_dataframe"] == ("raw", 100) == (first["login_df_dwh"][0].replace("cleaned", "raw"), 100)
    other = spark.newSession()
    assert all(other.table(name).count() == rows for name, (_, rows) in first.items())
    assert other.table("arpu_weekly").columns == ["active_users_weekly", "revenue_weekly", "arpu_weekly"]
    read_log(spark, odd, "logins").limit(50).write.mode("append").parquet(f"{source}/logins.parquet")
    again = {r["name"]: r.row_count for r in catalog.warehouse_catalog(spark, source, root=root).collect()}
    assert set(again) == set(first) and again["login_df_raw_dataframe"] == 150 == other.table("d_login_bi").count()


def test_keyed_hash_is_the_standard_one(spark):
    for secret in (b"k", b"s" * 100):
        row = spark.createDataFrame([("000041997",), (None,)], "id string").select(catalog.hmac_sha256(secret, F.col("id"))).collect()
        assert [r[0] for r in row] == [hmac.new(secret, b"000041997", "sha256").hexdigest(), None]


def test_copies_have_equal_keys_and_no_identifying_columns(spark, odd, scratch_dir):
    got = catalog.pseudonymised_logs(spark, odd, "made-up secret", scratch_dir)
    want = None
    for name in LOG_NAMES:
        rows = read_log(spark, odd, name).select(F.lit(name).alias("source"), "event_uuid", "user_id")
        want = rows if want is None else want.union(rows)
    keys = {u: hmac.new(b"made-up secret", u.encode(), "sha256").hexdigest() if u is not None else None
            for u in (r[0] for r in want.select("user_id").distinct().collect())}
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((s, e, keys[u])) for s, e, u in want.collect())
    copy = TableStore(spark, scratch_dir, odd).read("pseudonymised", "registrations")
    assert set(GameLogs(spark, odd).registrations.columns) - set(copy.columns) == {"user_id", "email", "user_name", "user_ingame_id"}
    own = [catalog.pseudonymised_logs(spark, odd, root=scratch_dir).agg(F.bit_xor(F.xxhash64("user_key"))).first() for _ in range(2)]
    assert own[0] == own[1] != got.agg(F.bit_xor(F.xxhash64("user_key"))).first()
