-- Purchases with the battles that the player started up to 30 minutes before.
WITH played AS (
  SELECT event_uuid, unnest(arg_min({'u': user_id, 't': event_timestamp, 'm': multiplayer_battle_mode}, collect_inserted_timestamp))
  FROM battles WHERE collect_inserted_timestamp <= event_timestamp + INTERVAL 48 HOURS GROUP BY event_uuid
), bought AS (SELECT DISTINCT event_uuid, user_id, event_timestamp, usd_cost FROM iap_purchases)
SELECT b.event_uuid AS purchase_uuid, p.event_uuid AS battle_uuid, b.user_id, b.event_timestamp AS purchased_at,
       p.t AS battle_started_at, b.usd_cost, p.m AS multiplayer_battle_mode
FROM bought b JOIN played p ON p.u = b.user_id AND b.event_timestamp BETWEEN p.t AND p.t + INTERVAL 30 MINUTES
