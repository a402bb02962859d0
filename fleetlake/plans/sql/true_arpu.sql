-- Active users, once-counted revenue and revenue per active user over [as_of - n, as_of], n = 1, 7, 30.
WITH w(window_days) AS (VALUES (1), (7), (30)),
s AS (SELECT DISTINCT user_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d
      FROM session_starts WHERE user_id IS NOT NULL),
p AS (SELECT DISTINCT event_uuid, usd_cost, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM iap_purchases),
x AS (SELECT w.window_days,
        (SELECT count(DISTINCT user_id) FROM s WHERE s.d BETWEEN DATE '2026-03-02' - w.window_days AND DATE '2026-03-02') AS au,
        CAST((SELECT sum(usd_cost) FROM p WHERE p.d BETWEEN DATE '2026-03-02' - w.window_days AND DATE '2026-03-02') AS DECIMAL(28,2)) AS rev
      FROM w)
SELECT CAST(window_days AS BIGINT) AS window_days, au AS active_users, rev AS revenue,
       CAST(CASE WHEN au = 0 THEN NULL ELSE CAST(sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) + au) // (2 * au)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(36,2)) AS arpu
FROM x
