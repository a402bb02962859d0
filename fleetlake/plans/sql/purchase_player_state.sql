-- The player's latest session start up to each purchase.
WITH bought AS (SELECT DISTINCT event_uuid, user_id, event_timestamp AS purchased_at, usd_cost FROM iap_purchases)
SELECT b.event_uuid, any_value(b.user_id) AS user_id, any_value(purchased_at) AS purchased_at, any_value(usd_cost) AS usd_cost,
       max(s.event_timestamp) AS state_since,
       arg_max_null(s.user_level, (s.event_timestamp, s.event_uuid, s.collect_inserted_timestamp)) AS user_level,
       arg_max_null(s.user_is_spender, (s.event_timestamp, s.event_uuid, s.collect_inserted_timestamp)) AS user_is_spender
FROM bought b LEFT JOIN session_starts s ON s.user_id = b.user_id AND s.event_timestamp <= purchased_at
GROUP BY b.event_uuid
