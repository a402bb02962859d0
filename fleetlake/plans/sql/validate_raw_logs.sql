-- Violations of each validation rule per log, zeros included.
WITH sk AS (SELECT DISTINCT session_id || user_id AS k FROM session_starts WHERE session_id || user_id IS NOT NULL)
SELECT 'session_starts' AS source, 'null_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violation_count FROM session_starts
UNION ALL
SELECT 'session_starts' AS source, 'null_session_id' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS violation_count FROM session_starts
UNION ALL
SELECT 'session_starts' AS source, 'future_event' AS rule, count(*) FILTER (WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02') AS violation_count FROM session_starts
UNION ALL
SELECT 'session_starts' AS source, 'late_arrival' AS rule, count(*) FILTER (WHERE collect_inserted_timestamp > event_timestamp + INTERVAL 24 HOUR) AS violation_count FROM session_starts
UNION ALL
SELECT 'session_starts', 'repeated_delivery', count(*) - count(DISTINCT event_uuid) FROM session_starts
UNION ALL
SELECT 'logins' AS source, 'null_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violation_count FROM logins
UNION ALL
SELECT 'logins' AS source, 'null_session_id' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS violation_count FROM logins
UNION ALL
SELECT 'logins' AS source, 'future_event' AS rule, count(*) FILTER (WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02') AS violation_count FROM logins
UNION ALL
SELECT 'logins', 'repeated_delivery', count(*) - count(DISTINCT event_uuid) FROM logins
UNION ALL
SELECT 'logins', 'orphan_session', count(*) FROM logins WHERE session_id || user_id IS NOT NULL AND session_id || user_id NOT IN (SELECT k FROM sk)
UNION ALL
SELECT 'battles' AS source, 'null_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violation_count FROM battles
UNION ALL
SELECT 'battles' AS source, 'null_session_id' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS violation_count FROM battles
UNION ALL
SELECT 'battles' AS source, 'future_event' AS rule, count(*) FILTER (WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02') AS violation_count FROM battles
UNION ALL
SELECT 'battles' AS source, 'late_arrival' AS rule, count(*) FILTER (WHERE collect_inserted_timestamp > event_timestamp + INTERVAL 24 HOUR) AS violation_count FROM battles
UNION ALL
SELECT 'battles', 'repeated_delivery', count(*) - count(DISTINCT event_uuid) FROM battles
UNION ALL
SELECT 'battles', 'orphan_session', count(*) FROM battles WHERE session_id || user_id IS NOT NULL AND session_id || user_id NOT IN (SELECT k FROM sk)
UNION ALL
SELECT 'iap_purchases' AS source, 'null_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violation_count FROM iap_purchases
UNION ALL
SELECT 'iap_purchases' AS source, 'null_session_id' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS violation_count FROM iap_purchases
UNION ALL
SELECT 'iap_purchases' AS source, 'future_event' AS rule, count(*) FILTER (WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02') AS violation_count FROM iap_purchases
UNION ALL
SELECT 'iap_purchases', 'repeated_delivery', count(*) - count(DISTINCT event_uuid) FROM iap_purchases
UNION ALL
SELECT 'iap_purchases', 'orphan_session', count(*) FROM iap_purchases WHERE session_id || user_id IS NOT NULL AND session_id || user_id NOT IN (SELECT k FROM sk)
UNION ALL
SELECT 'ship_transactions' AS source, 'null_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violation_count FROM ship_transactions
UNION ALL
SELECT 'ship_transactions' AS source, 'null_session_id' AS rule, count(*) FILTER (WHERE session_id IS NULL) AS violation_count FROM ship_transactions
UNION ALL
SELECT 'ship_transactions' AS source, 'future_event' AS rule, count(*) FILTER (WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02') AS violation_count FROM ship_transactions
UNION ALL
SELECT 'ship_transactions' AS source, 'late_arrival' AS rule, count(*) FILTER (WHERE collect_inserted_timestamp > event_timestamp + INTERVAL 24 HOUR) AS violation_count FROM ship_transactions
UNION ALL
SELECT 'ship_transactions', 'repeated_delivery', count(*) - count(DISTINCT event_uuid) FROM ship_transactions
UNION ALL
SELECT 'ship_transactions', 'orphan_session', count(*) FROM ship_transactions WHERE session_id || user_id IS NOT NULL AND session_id || user_id NOT IN (SELECT k FROM sk)
UNION ALL
SELECT 'registrations' AS source, 'null_user_id' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violation_count FROM registrations
UNION ALL
SELECT 'registrations' AS source, 'future_event' AS rule, count(*) FILTER (WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02') AS violation_count FROM registrations
UNION ALL
SELECT 'registrations' AS source, 'late_arrival' AS rule, count(*) FILTER (WHERE collect_inserted_timestamp > event_timestamp + INTERVAL 24 HOUR) AS violation_count FROM registrations
UNION ALL
SELECT 'registrations', 'repeated_delivery', count(*) - count(DISTINCT event_uuid) FROM registrations
