-- Per session date: fact revenue (fan-out included) against each matched purchase once.
WITH s AS (SELECT *, session_id || user_id AS jk FROM session_starts),
b AS (SELECT *, session_id || user_id AS jk FROM battles),
p AS (SELECT *, session_id || user_id AS jk FROM iap_purchases),
t AS (SELECT *, session_id || user_id AS jk FROM ship_transactions),
f AS (
  SELECT CAST(s.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS s_date, p.event_uuid AS p_uuid, p.usd_cost
  FROM s LEFT JOIN b ON s.jk = b.jk LEFT JOIN p ON s.jk = p.jk LEFT JOIN t ON s.jk = t.jk),
once AS (SELECT DISTINCT s_date, p_uuid, usd_cost FROM f WHERE p_uuid IS NOT NULL)
SELECT d.s_date AS session_date, CAST(d.fr AS DECIMAL(28,2)) AS fact_revenue,
       CAST((SELECT sum(o.usd_cost) FROM once o WHERE o.s_date = d.s_date) AS DECIMAL(28,2)) AS true_revenue
FROM (SELECT s_date, sum(usd_cost) AS fr FROM f GROUP BY s_date) d
