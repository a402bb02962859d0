-- Matches and players per map and day, ranked by matches within the day.
WITH m AS (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, map_name, count(DISTINCT multiplayer_battle_id) AS match_count,
                  count(DISTINCT user_id) AS player_count
           FROM battles WHERE map_name IS NOT NULL GROUP BY 1, 2)
SELECT event_date, map_name, match_count, player_count,
       (SELECT 1 + count(*) FROM m o WHERE o.event_date = m.event_date AND o.match_count > m.match_count) AS map_rank
FROM m
