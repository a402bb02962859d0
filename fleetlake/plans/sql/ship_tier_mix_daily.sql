-- Battle events per UTC day, ship tier and battle mode, repeated deliveries counted once.
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, ship_tier, multiplayer_battle_mode,
       count(DISTINCT event_uuid) AS battle_count
FROM battles GROUP BY ALL
