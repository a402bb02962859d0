-- Users per registration week and platform, and the share with a real payment in their first 7 days.
WITH r AS (
  SELECT user_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(platform, E' \t\r\n')) AS platform
  FROM registrations WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_timestamp, event_uuid, collect_inserted_timestamp) = 1),
c AS (
  SELECT r.*, EXISTS (SELECT 1 FROM iap_purchases p WHERE p.user_id = r.user_id AND p.usd_cost > 0 AND p.is_sandbox IS NOT TRUE
                      AND CAST(p.event_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN r.day AND r.day + 6) AS pays
  FROM r),
n AS (SELECT CAST(date_trunc('week', day) AS DATE) AS registration_week, platform, count(*) AS registered_users,
             count(*) FILTER (WHERE pays) AS payers FROM c GROUP BY ALL)
SELECT *, CAST(((200 * payers + registered_users) // (2 * registered_users)) / 100 AS DECIMAL(36,2)) AS conversion_rate FROM n
