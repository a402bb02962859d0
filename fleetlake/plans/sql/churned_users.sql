-- Users active in [as_of - 29, as_of - 7] with no session in [as_of - 6, as_of].
WITH sd AS (SELECT user_id, event_timestamp, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM session_starts WHERE user_id IS NOT NULL)
SELECT user_id, max(event_timestamp) FILTER (WHERE d <= DATE '2026-03-02' - 7) AS last_session
FROM sd GROUP BY user_id
HAVING count(*) FILTER (WHERE d BETWEEN DATE '2026-03-02' - 29 AND DATE '2026-03-02' - 7) > 0
   AND count(*) FILTER (WHERE d BETWEEN DATE '2026-03-02' - 6 AND DATE '2026-03-02') = 0
