-- From each session's start to its player's last battle or ship transaction in it, in seconds, by start date.
WITH began AS (
  SELECT session_id, user_id, min(event_timestamp) AS started_at FROM session_starts
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
), played AS (
  SELECT session_id, user_id, max(event_timestamp) AS played_at
  FROM (SELECT session_id, user_id, event_timestamp FROM battles
        UNION ALL SELECT session_id, user_id, event_timestamp FROM ship_transactions) GROUP BY ALL
), lengths AS (
  SELECT started_at::DATE AS session_date,
         greatest(coalesce(epoch_us(played_at) - epoch_us(started_at), 0), 0) / 1000000 AS seconds
  FROM began LEFT JOIN played USING (session_id, user_id)
)
SELECT session_date, count(*) AS session_count, count(*) FILTER (seconds > 0) AS played_session_count,
       avg(seconds) AS average_length_seconds, median(seconds) AS median_length_seconds
FROM lengths GROUP BY session_date
