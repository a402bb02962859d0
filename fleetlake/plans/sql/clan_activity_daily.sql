-- Battle events, distinct players and distinct matches per trimmed clan name and UTC day.
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, trim(clan_name) AS clan_name,
       count(DISTINCT event_uuid) AS battle_count, count(DISTINCT user_id) AS player_count,
       count(DISTINCT multiplayer_battle_id) AS match_count
FROM battles WHERE clan_name IS NOT NULL AND trim(clan_name) <> ''
GROUP BY 1, 2
