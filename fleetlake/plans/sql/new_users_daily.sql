-- Distinct active users (window 1) who appear in registrations at any time.
SELECT count(DISTINCT user_id) AS new_user_count
FROM session_starts
WHERE CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-03-02' - 1 AND user_id IN (SELECT user_id FROM registrations)
