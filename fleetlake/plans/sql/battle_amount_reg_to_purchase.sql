-- Fact rows whose battle date lies between the anchored registration and first purchase days.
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
anchor AS (SELECT s_user, min(s_date) AS reg_day, min(p_date) AS fp FROM f
           WHERE p_ts IS NOT NULL AND b_user IS NOT NULL GROUP BY s_user)
SELECT f.s_user AS session_user_id, count(*) AS battle_amount
FROM f JOIN anchor a ON f.s_user = a.s_user WHERE f.b_date BETWEEN a.reg_day AND a.fp GROUP BY 1
