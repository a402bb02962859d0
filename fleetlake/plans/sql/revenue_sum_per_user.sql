-- Revenue per user over [as_of - n, as_of], each purchase once, n = 1, 7, 30.
WITH e AS (SELECT DISTINCT event_uuid, user_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, usd_cost FROM iap_purchases
           WHERE user_id IS NOT NULL),
w(window_days) AS (VALUES (1), (7), (30))
SELECT CAST(w.window_days AS BIGINT) AS window_days, e.user_id, CAST(sum(e.usd_cost) AS DECIMAL(28,2)) AS revenue
FROM w JOIN e ON e.d BETWEEN DATE '2026-03-02' - w.window_days AND DATE '2026-03-02'
GROUP BY w.window_days, e.user_id
