-- Quarantined events per log with the first reason that holds.
WITH sk AS (SELECT DISTINCT session_id || user_id AS k FROM session_starts WHERE session_id || user_id IS NOT NULL)
SELECT DISTINCT 'session_starts' AS source, event_uuid, reason FROM (
  SELECT event_uuid, CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN session_id IS NULL THEN 'null_session_id'
            WHEN CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02' THEN 'future_event' END AS reason
  FROM session_starts) WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'logins' AS source, event_uuid, reason FROM (
  SELECT event_uuid, CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN session_id IS NULL THEN 'null_session_id'
            WHEN CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02' THEN 'future_event'
            WHEN session_id || user_id NOT IN (SELECT k FROM sk) THEN 'orphan_session' END AS reason
  FROM logins) WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'battles' AS source, event_uuid, reason FROM (
  SELECT event_uuid, CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN session_id IS NULL THEN 'null_session_id'
            WHEN CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02' THEN 'future_event'
            WHEN session_id || user_id NOT IN (SELECT k FROM sk) THEN 'orphan_session' END AS reason
  FROM battles) WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'iap_purchases' AS source, event_uuid, reason FROM (
  SELECT event_uuid, CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN session_id IS NULL THEN 'null_session_id'
            WHEN CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02' THEN 'future_event'
            WHEN session_id || user_id NOT IN (SELECT k FROM sk) THEN 'orphan_session' END AS reason
  FROM iap_purchases) WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT 'ship_transactions' AS source, event_uuid, reason FROM (
  SELECT event_uuid, CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN session_id IS NULL THEN 'null_session_id'
            WHEN CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) > DATE '2026-03-02' THEN 'future_event'
            WHEN session_id || user_id NOT IN (SELECT k FROM sk) THEN 'orphan_session' END AS reason
  FROM ship_transactions) WHERE reason IS NOT NULL
