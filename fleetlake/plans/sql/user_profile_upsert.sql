-- One profile per user: first and last session, latest row's values, distinct sessions.
SELECT user_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       arg_max_null(user_level, (event_timestamp, event_uuid, collect_inserted_timestamp)) AS user_level,
       arg_max_null(platform, (event_timestamp, event_uuid, collect_inserted_timestamp)) AS platform,
       arg_max_null(user_is_spender, (event_timestamp, event_uuid, collect_inserted_timestamp)) AS user_is_spender,
       count(DISTINCT session_id) AS session_count
FROM session_starts WHERE user_id IS NOT NULL GROUP BY user_id
