"""Reading a log yields its declared columns and types, whatever the file holds."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from fleetlake.plans.quality import validate_raw_logs
from fleetlake.sources.logs import read_log
from fleetlake.sources.schemas import LOG_SCHEMAS
from fleetlake.sources.tables import default_root


def test_read_log_casts_fills_and_drops(spark, scratch_dir):
    # A made-up registrations file: user_level stored as int, user_name missing, one extra column.
    rows = [("e1", 7, dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), "42", 3, "x")]
    df = spark.createDataFrame(rows, "event_uuid string, event_id int, event_timestamp timestamp, "
                                     "user_id string, user_level int, extra string")
    df.write.parquet(os.path.join(scratch_dir, "registrations.parquet"))
    got = read_log(spark, scratch_dir, "registrations")
    assert got.schema == LOG_SCHEMAS["registrations"]
    r = got.first()
    assert (r.event_id, r.user_level, r.user_id, r.user_name) == (7, 3, "42", None)


def test_validation_refuses_logs_without_declared_columns(spark, scratch_dir):
    for name, schema in LOG_SCHEMAS.items():
        table = spark.createDataFrame([], schema)
        table.drop("event_uuid" if name == "battles" else "").write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    with pytest.raises(ValueError, match="battles.*event_uuid"):
        validate_raw_logs(spark, scratch_dir)


def test_tables_live_in_the_default_warehouse_of_a_cluster_too():
    warehouse = f"file:{os.getcwd()}/spark-warehouse"
    session = SimpleNamespace(conf={"spark.master": "spark://host:7077", "spark.sql.warehouse.dir": warehouse})
    with pytest.warns(UserWarning, match="share the warehouse"):
        assert default_root(session, "/data").startswith(f"{warehouse}/fleetlake/")
