-- Per event date: distinct purchases, distinct buyers and revenue once per purchase.
WITH e AS (SELECT DISTINCT event_uuid, user_id, usd_cost, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM iap_purchases)
SELECT d AS event_date, count(DISTINCT event_uuid) AS purchase_count, count(DISTINCT user_id) AS buyer_count,
       CAST(sum(usd_cost) AS DECIMAL(28,2)) AS revenue
FROM e GROUP BY d
