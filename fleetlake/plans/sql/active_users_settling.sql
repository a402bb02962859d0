-- A day's users: how many were known by its end, how many there are, and when the last of them became known.
WITH known AS (
  SELECT event_timestamp::DATE AS activity_date, user_id, min(collect_inserted_timestamp::DATE) AS known
  FROM session_starts GROUP BY ALL
)
SELECT activity_date, count(user_id) FILTER (known <= activity_date) AS first_users, count(user_id) AS final_users,
       max(known) FILTER (user_id IS NOT NULL) AS settled_date
FROM known GROUP BY activity_date
