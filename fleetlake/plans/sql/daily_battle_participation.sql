-- Distinct battle event ids per user and UTC date.
SELECT user_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, count(DISTINCT event_id) AS battle_count
FROM battles WHERE user_id IS NOT NULL GROUP BY 1, 2
