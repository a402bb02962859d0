-- One row per battle event: the columns of its earliest delivery.
SELECT event_uuid, event_id, event_timestamp, collect_inserted_timestamp, user_id, session_id, multiplayer_battle_id
FROM (SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY collect_inserted_timestamp) AS rn FROM battles)
WHERE rn = 1
