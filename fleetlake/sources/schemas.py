"""Declared schemas of the six raw game logs and the star-schema definitions.

The declared types are enforced on read: a file whose physical type differs
from its declaration fails the scan instead of flowing on with a wrong type.
Column names are lower case throughout.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, B, D, TS = StringType(), LongType(), BooleanType(), DoubleType(), TimestampType()
MONEY = DecimalType(18, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SESSION_STARTS = _struct(
    ("event_uuid", S), ("event_id", L), ("event_timestamp", TS),
    ("collect_inserted_timestamp", TS), ("session_id", S), ("user_id", S),
    ("user_geo_location", S), ("user_is_spender", B), ("android_registration_id", S),
    ("device_id", S), ("server_version", S), ("client_version", S), ("platform", S),
    ("store", S), ("user_level", L), ("user_is_premium", B), ("ms_since_last_event", D),
    ("gdpr_processed_ts", TS),
)

LOGINS = _struct(
    ("event_uuid", S), ("event_id", L), ("event_timestamp", TS),
    ("login_authentication_platform", S), ("login_successful", B), ("platform", S),
    ("sdk_version", S), ("server_cluster", S), ("row_number", L), ("device_id", S),
    ("login_attempt_id", S), ("server_version", S), ("client_version", S),
    ("user_id", S), ("session_id", S), ("user_is_spender", B), ("sc_balance", L),
    ("hc_balance", L),
)

BATTLES = _struct(
    ("event_uuid", S), ("event_id", L), ("event_timestamp", TS),
    ("collect_inserted_timestamp", TS), ("map_id", S), ("map_name", S),
    ("multiplayer_battle_id", S), ("multiplayer_battle_mode", S),
    ("multiplayer_battle_team", S), ("multiplayer_battle_type", S),
    ("challenge_id_1", S), ("challenge_id_2", S), ("challenge_id_3", S), ("team_id", S),
    ("user_id", S), ("session_id", S), ("ship_id", S), ("ship_name", S), ("ship_tier", L),
    ("clan_name", S), ("user_is_spender", B), ("ms_since_last_event", D),
)

IAP_PURCHASES = _struct(
    ("event_uuid", S), ("event_id", S), ("event_timestamp", TS), ("hc_product_value", L),
    ("hc_product_value_bonus", L), ("in_app_purchase_id", S), ("is_sandbox", B),
    ("payment_country", S), ("platform", S), ("platform_purchase_key", S),
    ("product_name", S), ("real_currency_amount", MONEY), ("real_currency_type", S),
    ("usd_cost", MONEY), ("free_xp_amount", L), ("silver_amount", L), ("gold_amount", L),
    ("is_freetrial", S), ("user_id", S), ("session_id", S), ("validated", B),
    ("user_is_spender", B), ("store", S),
)

SHIP_TRANSACTIONS = _struct(
    ("event_uuid", S), ("event_id", L), ("event_timestamp", TS),
    ("collect_inserted_timestamp", TS), ("sc_amount", L), ("hc_amount", L),
    ("session_id", S), ("ship_id", S), ("ship_name", S), ("ship_nation", S),
    ("ship_premium", B), ("ship_tier", L), ("ship_type", S), ("transaction_id", S),
    ("user_id", S), ("is_free_gift", B), ("ship_limited", L), ("reason", S),
    ("reason_extra", S), ("in_app_purchase_id", S),
)

REGISTRATIONS = _struct(
    ("event_uuid", S), ("event_id", L), ("event_timestamp", TS),
    ("collect_inserted_timestamp", TS), ("birth_year", TS), ("email", S), ("gender", S),
    ("user_country", S), ("user_id", S), ("user_level", L), ("user_name", S),
    ("user_score", L), ("user_server", S), ("user_xp", L), ("user_region", S),
    ("user_geo", S), ("user_clan_id", S), ("user_type", S), ("user_clan_level", L),
    ("user_ingame_id", S), ("session_id", S), ("campaign_instance", S), ("platform", S),
    ("store", S),
)

# Source log name -> declared schema, in the order the layers process them.
LOG_SCHEMAS: dict[str, StructType] = {
    "session_starts": SESSION_STARTS,
    "logins": LOGINS,
    "battles": BATTLES,
    "iap_purchases": IAP_PURCHASES,
    "ship_transactions": SHIP_TRANSACTIONS,
    "registrations": REGISTRATIONS,
}
LOG_NAMES: tuple[str, ...] = tuple(LOG_SCHEMAS)

# Logs that carry the collector's arrival time.
COLLECTED_LOGS = tuple(n for n, s in LOG_SCHEMAS.items() if "collect_inserted_timestamp" in s.names)

# Cleaned-layer projections: the columns of each log that the star schema keeps,
# in star-schema order, followed by the derived join_key.
SILVER_COLUMNS: dict[str, list[str]] = {
    "iap_purchases": [
        "event_timestamp", "hc_product_value", "hc_product_value_bonus", "event_id",
        "in_app_purchase_id", "is_sandbox", "payment_country", "platform",
        "platform_purchase_key", "product_name", "real_currency_amount",
        "real_currency_type", "usd_cost", "free_xp_amount", "silver_amount", "gold_amount",
        "is_freetrial", "user_id", "session_id", "join_key",
    ],
    "logins": [
        "event_id", "event_timestamp", "event_uuid", "login_authentication_platform",
        "login_successful", "platform", "sdk_version", "server_cluster", "row_number",
        "device_id", "login_attempt_id", "server_version", "client_version", "user_id",
        "session_id", "join_key",
    ],
    "battles": [
        "event_id", "event_timestamp", "event_uuid", "map_id", "map_name",
        "multiplayer_battle_id", "multiplayer_battle_mode", "multiplayer_battle_team",
        "multiplayer_battle_type", "challenge_id_3", "challenge_id_1", "challenge_id_2",
        "team_id", "user_id", "session_id", "join_key",
    ],
    "registrations": [
        "birth_year", "email", "event_timestamp", "event_uuid", "event_id", "gender",
        "user_country", "user_id", "user_level", "user_name", "user_score", "user_server",
        "user_xp", "user_region", "user_geo", "user_clan_id", "user_type",
        "user_clan_level", "user_ingame_id", "session_id", "join_key",
    ],
    "session_starts": [
        "android_registration_id", "event_id", "event_timestamp", "event_uuid",
        "session_id", "user_id", "user_geo_location", "user_is_spender", "device_id",
        "server_version", "client_version", "join_key",
    ],
    "ship_transactions": [
        "event_id", "event_timestamp", "event_uuid", "sc_amount", "session_id", "ship_id",
        "ship_name", "ship_nation", "ship_premium", "ship_tier", "ship_type",
        "transaction_id", "user_id", "is_free_gift", "ship_limited", "join_key",
    ],
}

# Star-schema dimension name of each log.
GOLD_TABLES: dict[str, str] = {
    "iap_purchases": "d_in_app_purchase_bi",
    "logins": "d_login_bi",
    "battles": "d_multiplayer_battle_bi",
    "registrations": "d_new_user_bi",
    "session_starts": "d_session_started_bi",
    "ship_transactions": "d_ship_transaction_bi",
}
USER_TABLE = "d_user_id_bi"
FACT_TABLE = "f_multi_ships_bi"

# Star-schema renames, as old name -> new name. The renames are irregular on
# purpose (the session key becomes session_android_join_key and several
# columns keep their names), so they are listed, not derived from a prefix.
GOLD_RENAMES: dict[str, dict[str, str]] = {
    "iap_purchases": {
        "event_timestamp": "in_app_event_timestamp",
        "hc_product_value": "in_app_hc_product_value",
        "hc_product_value_bonus": "in_app_hc_product_value_bonus",
        "event_id": "in_app_event_id",
        "is_sandbox": "in_app_is_sandbox",
        "payment_country": "in_app_payment_country",
        "platform": "in_app_platform",
        "platform_purchase_key": "in_app_platform_purchase_key",
        "product_name": "in_app_product_name",
        "real_currency_amount": "in_app_real_currency_amount",
        "real_currency_type": "in_app_real_currency_type",
        "usd_cost": "in_app_usd_cost",
        "free_xp_amount": "in_app_free_xp_amount",
        "silver_amount": "in_app_silver_amount",
        "gold_amount": "in_app_gold_amount",
        "is_freetrial": "in_app_is_freetrial",
        "user_id": "in_app_user_id",
        "session_id": "in_app_session_id",
        "join_key": "in_app_join_key",
    },
    "logins": {
        "event_id": "login_event_id",
        "event_timestamp": "login_event_timestamp",
        "event_uuid": "login_event_uuid",
        "platform": "login_platform",
        "sdk_version": "login_sdk_version",
        "server_cluster": "login_server_cluster",
        "row_number": "login_row_number",
        "device_id": "login_device_id",
        "server_version": "login_server_version",
        "client_version": "login_client_version",
        "user_id": "login_user_id",
        "session_id": "login_session_id",
        "join_key": "login_join_key",
    },
    "session_starts": {
        "android_registration_id": "session_android_registration_id",
        "event_id": "session_event_id",
        "event_timestamp": "session_event_timestamp",
        "event_uuid": "session_event_uuid",
        "session_id": "session_session_id",
        "user_id": "session_user_id",
        "user_geo_location": "session_user_geo_location",
        "user_is_spender": "session_user_is_spender",
        "device_id": "session_device_id",
        "server_version": "session_server_version",
        "client_version": "session_client_version",
        "join_key": "session_android_join_key",
    },
    "registrations": {
        "birth_year": "user_birth_year",
        "email": "user_email",
        "event_timestamp": "user_event_timestamp",
        "event_uuid": "user_event_uuid",
        "event_id": "user_event_id",
        "gender": "user_gender",
        "user_id": "user_user_id",
        "session_id": "user_session_id",
        "join_key": "user_join_key",
    },
    "battles": {
        "event_id": "multiplayer_event_id",
        "event_timestamp": "multiplayer_event_timestamp",
        "event_uuid": "multiplayer_event_uuid",
        "map_id": "multiplayer_map_id",
        "map_name": "multiplayer_map_name",
        "challenge_id_3": "multiplayer_challenge_id_3",
        "challenge_id_1": "multiplayer_challenge_id_1",
        "challenge_id_2": "multiplayer_challenge_id_2",
        "team_id": "multiplayer_team_id",
        "user_id": "multiplayer_user_id",
        "session_id": "multiplayer_session_id",
        "join_key": "multiplayer_join_key",
    },
    "ship_transactions": {
        "event_id": "ship_trans_event_id",
        "event_timestamp": "ship_trans_event_timestamp",
        "event_uuid": "ship_trans_event_uuid",
        "sc_amount": "ship_trans_sc_amount",
        "session_id": "ship_trans_session_id",
        "ship_id": "ship_trans_ship_id",
        "ship_name": "ship_trans_ship_name",
        "ship_nation": "ship_trans_ship_nation",
        "ship_premium": "ship_trans_ship_premium",
        "ship_tier": "ship_trans_ship_tier",
        "ship_type": "ship_trans_ship_type",
        "transaction_id": "ship_trans_transaction_id",
        "user_id": "ship_trans_user_id",
        "is_free_gift": "ship_trans_is_free_gift",
        "ship_limited": "ship_trans_ship_limited",
        "join_key": "ship_trans_join_key",
    },
}
# The returning-user table keeps user_id and user_is_spender and renames its key.
USER_TABLE_RENAMES = {"join_key": "user_join_key"}


def gold_columns(log: str) -> list[str]:
    """Star-schema column names of a log's dimension, in order."""
    renames = GOLD_RENAMES[log]
    return [renames.get(c, c) for c in SILVER_COLUMNS[log]]
