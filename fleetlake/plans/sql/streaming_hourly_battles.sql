-- Distinct battles per event hour and mode, ignoring deliveries collected over 48 hours late.
SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_timestamp) + INTERVAL 1 HOUR AS window_end,
       multiplayer_battle_mode, count(DISTINCT event_uuid) AS battle_count
FROM battles
WHERE collect_inserted_timestamp <= event_timestamp + INTERVAL 48 HOUR
GROUP BY 1, 2, 3
