-- One row per (session_id, user_id) with distinct event counts and once-counted revenue.
WITH s AS (SELECT session_id, user_id, session_id || user_id AS join_key, min(event_timestamp) AS session_start
           FROM session_starts WHERE session_id || user_id IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT session_id || user_id AS k, count(DISTINCT event_uuid) AS n FROM battles GROUP BY 1),
t AS (SELECT session_id || user_id AS k, count(DISTINCT event_uuid) AS n FROM ship_transactions GROUP BY 1),
pe AS (SELECT DISTINCT session_id || user_id AS k, event_uuid, usd_cost FROM iap_purchases),
p AS (SELECT k, count(DISTINCT event_uuid) AS n, sum(usd_cost) AS r FROM pe GROUP BY 1)
SELECT s.session_id, s.user_id, s.join_key, s.session_start,
       coalesce(b.n, 0) AS battle_count, coalesce(p.n, 0) AS purchase_count,
       coalesce(t.n, 0) AS ship_transaction_count, CAST(p.r AS DECIMAL(28,2)) AS revenue
FROM s LEFT JOIN b ON b.k = s.join_key LEFT JOIN p ON p.k = s.join_key LEFT JOIN t ON t.k = s.join_key
