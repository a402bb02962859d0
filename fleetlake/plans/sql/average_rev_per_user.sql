-- All-time fact revenue per active day, per user with a purchase.
WITH s AS (SELECT *, session_id || user_id AS jk FROM session_starts),
b AS (SELECT *, session_id || user_id AS jk FROM battles),
p AS (SELECT *, session_id || user_id AS jk FROM iap_purchases),
t AS (SELECT *, session_id || user_id AS jk FROM ship_transactions),
f AS (
  SELECT s.user_id AS s_user, s.event_timestamp AS s_ts, CAST(s.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS s_date,
         s.user_is_spender AS s_spender, b.user_id AS b_user, b.event_id AS b_event_id,
         CAST(b.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS b_date, p.user_id AS p_user, p.event_timestamp AS p_ts,
         CAST(p.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS p_date, p.usd_cost, t.ship_name, t.sc_amount
  FROM s LEFT JOIN b ON s.jk = b.jk LEFT JOIN p ON s.jk = p.jk LEFT JOIN t ON s.jk = t.jk)
SELECT s_user AS session_user_id, CAST(CASE WHEN (count(DISTINCT s_date)) = 0 THEN NULL ELSE CAST(sign(sum(usd_cost)) * ((2 * abs(CAST((sum(usd_cost)) * 100 AS HUGEINT)) + (count(DISTINCT s_date))) // (2 * (count(DISTINCT s_date)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(36,2)) AS average_rev_per_user
FROM f WHERE s_user IS NOT NULL GROUP BY s_user HAVING count(p_ts) > 0
