-- Distinct users whose first registration date lies in [as_of - n, as_of], n = 1, 7, 30.
WITH reg AS (SELECT user_id, min(CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS reg_date FROM registrations GROUP BY user_id), w(window_days) AS (VALUES (1), (7), (30))
SELECT CAST(w.window_days AS BIGINT) AS window_days,
       count(reg.user_id) AS registered_user_count
FROM w LEFT JOIN reg ON reg.reg_date BETWEEN DATE '2026-03-02' - w.window_days AND DATE '2026-03-02'
GROUP BY w.window_days
