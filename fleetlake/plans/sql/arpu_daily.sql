-- Active users, fact revenue and revenue per active user.
WITH s AS (SELECT *, session_id || user_id AS jk FROM session_starts),
b AS (SELECT *, session_id || user_id AS jk FROM battles),
p AS (SELECT *, session_id || user_id AS jk FROM iap_purchases),
t AS (SELECT *, session_id || user_id AS jk FROM ship_transactions),
f AS (
  SELECT s.user_id AS s_user, s.event_timestamp AS s_ts, CAST(s.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS s_date,
         s.user_is_spender AS s_spender, b.user_id AS b_user, b.event_id AS b_event_id,
         CAST(b.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS b_date, p.user_id AS p_user, p.event_timestamp AS p_ts,
         CAST(p.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS p_date, p.usd_cost, t.ship_name, t.sc_amount
  FROM s LEFT JOIN b ON s.jk = b.jk LEFT JOIN p ON s.jk = p.jk LEFT JOIN t ON s.jk = t.jk),
a AS (SELECT count(DISTINCT s_user) AS u, sum(usd_cost) AS r FROM f WHERE s_date >= DATE '2026-03-02' - 1)
SELECT u AS active_users_daily, CAST(r AS DECIMAL(28,2)) AS revenue_daily, CAST(CASE WHEN (u) = 0 THEN NULL ELSE CAST(sign(r) * ((2 * abs(CAST((r) * 100 AS HUGEINT)) + (u)) // (2 * (u))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(36,2)) AS arpu_daily FROM a
