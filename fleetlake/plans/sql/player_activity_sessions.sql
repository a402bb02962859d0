-- Battles per player, each event once (earliest delivery), split into sessions by gaps of 30 minutes or more.
WITH e AS (
  SELECT arg_min(user_id, collect_inserted_timestamp) AS user_id,
         arg_min(event_timestamp, collect_inserted_timestamp) AS ts
  FROM battles WHERE user_id IS NOT NULL GROUP BY event_uuid),
g AS (
  SELECT user_id, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT user_id, ts, sum(brk) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS battle_count
FROM s GROUP BY user_id, sid
