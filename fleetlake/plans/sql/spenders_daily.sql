-- Distinct users flagged as spenders on a session in the window.
SELECT count(DISTINCT user_id) AS spenders_daily
FROM session_starts
WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-03-02' - 1 AND user_is_spender
