"""Every query of the library by name, each a function of ``(spark, source_dir)``.

The command line (``python -m fleetlake``) and the view publisher read this
table; optional parameters such as ``as_of`` keep their defaults here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans import (
    activity, analytics, catalog, cohorts, headline, incremental, layers, models, per_user, players, quality,
    views,
)
from fleetlake.streaming import jobs

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "active_users_daily": headline.active_users_daily,
    "active_users_weekly": headline.active_users_weekly,
    "active_users_monthly": headline.active_users_monthly,
    "new_users_daily": headline.new_users_daily,
    "new_users_weekly": headline.new_users_weekly,
    "new_users_monthly": headline.new_users_monthly,
    "revenue_daily": headline.revenue_daily,
    "revenue_weekly": headline.revenue_weekly,
    "revenue_monthly": headline.revenue_monthly,
    "spenders_daily": headline.spenders_daily,
    "spenders_weekly": headline.spenders_weekly,
    "spenders_monthly": headline.spenders_monthly,
    "arpu_daily": headline.arpu_daily,
    "arpu_weekly": headline.arpu_weekly,
    "arpu_monthly": headline.arpu_monthly,
    "arrpu_daily": headline.arrpu_daily,
    "arrpu_weekly": headline.arrpu_weekly,
    "arrpu_monthly": headline.arrpu_monthly,
    "one_day_retention_rate": headline.one_day_retention_rate,
    "three_day_retention_rate": headline.three_day_retention_rate,
    "seven_day_retention_rate": headline.seven_day_retention_rate,
    "seven_day_conversion_rate": headline.seven_day_conversion_rate,
    "user_ship_table": per_user.user_ship_table,
    "daily_ship_table": per_user.daily_ship_table,
    "battle_amount_reg_to_purchase": per_user.battle_amount_reg_to_purchase,
    "login_amount_reg_to_purchase": per_user.login_amount_reg_to_purchase,
    "day_amount_reg_to_purchase": per_user.day_amount_reg_to_purchase,
    "average_rev_per_user": per_user.average_rev_per_user,
    "daily_rev_per_user": per_user.daily_rev_per_user,
    "weekly_rev_per_user": per_user.weekly_rev_per_user,
    "monthly_rev_per_user": per_user.monthly_rev_per_user,
    "new_user_battle_count_1_day": per_user.new_user_battle_count_1_day,
    "new_user_battle_count_3_day": per_user.new_user_battle_count_3_day,
    "new_user_battle_count_7_day": per_user.new_user_battle_count_7_day,
    "new_user_battle_count_14_day": per_user.new_user_battle_count_14_day,
    "battle_participation_active": per_user.battle_participation_active,
    "registered_users": cohorts.registered_users,
    "returning_spenders": cohorts.returning_spenders,
    "cohort_retention": cohorts.cohort_retention,
    "cohort_conversion": cohorts.cohort_conversion,
    "pre_purchase_funnel": cohorts.pre_purchase_funnel,
    "revenue_sum_per_user": cohorts.revenue_sum_per_user,
    "new_user_daily_battles": cohorts.new_user_daily_battles,
    "daily_battle_participation": cohorts.daily_battle_participation,
    "ship_popularity_rank": cohorts.ship_popularity_rank,
    "session_summary": cohorts.session_summary,
    "fanout_revenue_reconciliation": cohorts.fanout_revenue_reconciliation,
    "returning_users": cohorts.returning_users,
    "returning_users_dedup": cohorts.returning_users_dedup,
    "join_key_collisions": cohorts.join_key_collisions,
    "true_arpu": cohorts.true_arpu,
    "daily_kpi_series": analytics.daily_kpi_series,
    "rolling_active_users": analytics.rolling_active_users,
    "cohort_retention_matrix": analytics.cohort_retention_matrix,
    "user_lifetime_revenue": analytics.user_lifetime_revenue,
    "top_spenders": analytics.top_spenders,
    "revenue_by_country_platform": analytics.revenue_by_country_platform,
    "map_popularity_daily": analytics.map_popularity_daily,
    "battle_mode_daily": analytics.battle_mode_daily,
    "login_failure_rate": analytics.login_failure_rate,
    "ship_net_flow_daily": analytics.ship_net_flow_daily,
    "user_ship_holdings": analytics.user_ship_holdings,
    "spender_flag_audit": analytics.spender_flag_audit,
    "new_vs_returning_daily": analytics.new_vs_returning_daily,
    "churned_users": analytics.churned_users,
    "net_revenue_excluding_test": analytics.net_revenue_excluding_test,
    "approx_daily_active_users": analytics.approx_daily_active_users,
    "approx_battles_per_user_quantiles": analytics.approx_battles_per_user_quantiles,
    "spender_status_history": analytics.spender_status_history,
    "clan_activity_daily": analytics.clan_activity_daily,
    "ship_tier_mix_daily": analytics.ship_tier_mix_daily,
    "payer_conversion_by_platform": analytics.payer_conversion_by_platform,
    "active_users_settling": activity.active_users_settling,
    "session_length_daily": activity.session_length_daily,
    "purchase_player_state": activity.purchase_player_state,
    "revenue_subtotals": activity.revenue_subtotals,
    "warehouse_catalog": catalog.warehouse_catalog,
    "pseudonymised_logs": catalog.pseudonymised_logs,
    "active_users_any_range": incremental.active_users_any_range,
    "bot_account_detection": players.bot_account_detection,
    "ship_recommendations": players.ship_recommendations,
    "churn_prediction": models.churn_prediction,
    "conversion_propensity": models.conversion_propensity,
    "player_segments": models.player_segments,
    "deduplicate_events": quality.deduplicate_events,
    "delivery_quality_report": quality.delivery_quality_report,
    "validate_raw_logs": quality.validate_raw_logs,
    "quarantine_bad_events": quality.quarantine_bad_events,
    "player_activity_sessions": quality.player_activity_sessions,
    "co_play_components": quality.co_play_components,
    "raw_tables_ingestion": layers.raw_tables_ingestion,
    "dwh_layer_build": layers.dwh_layer_build,
    "bi_layer_build": layers.bi_layer_build,
    "kpi_calculations": views.kpi_calculations,
    "daily_full_refresh": views.daily_full_refresh,
    "incremental_event_merge": incremental.incremental_event_merge,
    "user_profile_upsert": incremental.user_profile_upsert,
    "streaming_battle_ingest": jobs.streaming_battle_ingest,
    "streaming_hourly_battles": jobs.streaming_hourly_battles,
    "streaming_daily_revenue": jobs.streaming_daily_revenue,
    "streaming_purchases_after_battle": jobs.streaming_purchases_after_battle,
}
