-- Daily distinct users split into registered and returning users.
WITH sd AS (SELECT DISTINCT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, user_id FROM session_starts WHERE user_id IS NOT NULL)
SELECT d AS activity_date,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM registrations)) AS new_active,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM registrations)) AS returning_active
FROM sd GROUP BY 1
