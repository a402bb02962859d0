-- Per date of the span: active users, once-counted revenue and revenue per active user.
WITH pe AS (SELECT DISTINCT event_uuid, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, usd_cost FROM iap_purchases),
sd AS (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, user_id FROM session_starts),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT d FROM sd UNION ALL SELECT d FROM pe)),
days AS (SELECT CAST(unnest(range(lo, hi + 1, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
x AS (SELECT days.d,
        (SELECT count(DISTINCT user_id) FROM sd WHERE sd.d = days.d) AS au,
        CAST(coalesce((SELECT sum(usd_cost) FROM pe WHERE pe.d = days.d), 0) AS DECIMAL(28,2)) AS rev
      FROM days)
SELECT d AS activity_date, au AS active_users, rev AS revenue, CAST(CASE WHEN (au) = 0 THEN NULL ELSE CAST(sign(rev) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + (au)) // (2 * (au))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(36,2)) AS arpu FROM x
