-- Share of users registered in [as_of - n, as_of] who battled in the same window.
WITH reg AS (SELECT user_id, min(CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS reg_date FROM registrations GROUP BY user_id), w(window_days) AS (VALUES (1), (3), (7)),
c AS (
  SELECT w.window_days, reg.user_id,
         EXISTS (SELECT 1 FROM battles b WHERE b.user_id = reg.user_id
                 AND CAST(b.event_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-02' - w.window_days AND DATE '2026-03-02') AS battled
  FROM w JOIN reg ON reg.reg_date BETWEEN DATE '2026-03-02' - w.window_days AND DATE '2026-03-02')
SELECT CAST(w.window_days AS BIGINT) AS window_days, count(c.user_id) AS new_user_count,
       count(c.user_id) FILTER (WHERE c.battled) AS battled_user_count,
       CAST(CASE WHEN (count(c.user_id)) = 0 THEN NULL ELSE CAST(sign(count(c.user_id) FILTER (WHERE c.battled)) * ((2 * abs(CAST((count(c.user_id) FILTER (WHERE c.battled)) * 100 AS HUGEINT)) + (count(c.user_id))) // (2 * (count(c.user_id)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(36,2)) AS retention_rate
FROM w LEFT JOIN c ON c.window_days = w.window_days GROUP BY w.window_days
