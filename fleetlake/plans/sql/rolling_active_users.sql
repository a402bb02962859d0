-- Daily, trailing 7-day and 30-day distinct users and stickiness, every date.
WITH sd AS (SELECT DISTINCT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, user_id FROM session_starts WHERE user_id IS NOT NULL),
days AS (SELECT CAST(unnest(range(min(d), max(d) + 1, INTERVAL 1 DAY)) AS DATE) AS d FROM sd),
x AS (SELECT days.d,
        (SELECT count(DISTINCT user_id) FROM sd WHERE sd.d = days.d) AS dau,
        (SELECT count(DISTINCT user_id) FROM sd WHERE sd.d BETWEEN days.d - 6 AND days.d) AS wau,
        (SELECT count(DISTINCT user_id) FROM sd WHERE sd.d BETWEEN days.d - 29 AND days.d) AS mau
      FROM days)
SELECT d AS activity_date, dau, wau, mau, CAST(CASE WHEN (mau) = 0 THEN NULL ELSE CAST(sign(dau) * ((2 * abs(CAST((dau) * 100 AS HUGEINT)) + (mau)) // (2 * (mau))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(36,2)) AS stickiness FROM x
