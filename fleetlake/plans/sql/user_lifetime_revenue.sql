-- Per user and purchase date: day revenue and cumulative revenue to date.
WITH pe AS (SELECT DISTINCT event_uuid, user_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, usd_cost FROM iap_purchases WHERE user_id IS NOT NULL),
dr AS (SELECT user_id, d, CAST(coalesce(sum(usd_cost), 0) AS DECIMAL(28,2)) AS r FROM pe GROUP BY 1, 2)
SELECT a.user_id, a.d AS purchase_date, a.r AS day_revenue,
       CAST((SELECT sum(b.r) FROM dr b WHERE b.user_id = a.user_id AND b.d <= a.d) AS DECIMAL(28,2)) AS cumulative_revenue
FROM dr a
