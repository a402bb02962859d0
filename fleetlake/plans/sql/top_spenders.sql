-- Users whose all-time revenue rank is at most 100, ties included.
WITH pe AS (SELECT DISTINCT event_uuid, user_id, usd_cost FROM iap_purchases WHERE user_id IS NOT NULL),
u AS (SELECT user_id, CAST(sum(usd_cost) AS DECIMAL(28,2)) AS revenue FROM pe GROUP BY 1 HAVING sum(usd_cost) IS NOT NULL),
r AS (SELECT user_id, revenue, (SELECT 1 + count(*) FROM u o WHERE o.revenue > u.revenue) AS revenue_rank FROM u)
SELECT user_id, revenue, revenue_rank FROM r WHERE revenue_rank <= 100
