-- Distinct users with a session on or after as_of - 1 days (no upper bound).
SELECT count(DISTINCT user_id) AS active_user_count
FROM session_starts
WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-03-02' - 1
