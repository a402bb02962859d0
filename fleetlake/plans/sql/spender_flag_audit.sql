-- Users whose spender flag disagrees with their paid purchases.
WITH fl AS (SELECT DISTINCT user_id FROM session_starts WHERE user_id IS NOT NULL AND user_is_spender),
pd AS (SELECT user_id, count(DISTINCT event_uuid) AS n FROM iap_purchases
       WHERE user_id IS NOT NULL AND usd_cost > 0 AND NOT coalesce(is_sandbox, false) GROUP BY 1)
SELECT user_id, 'flag_without_purchase' AS issue, CAST(0 AS BIGINT) AS paid_purchase_count
FROM fl WHERE user_id NOT IN (SELECT user_id FROM pd)
UNION ALL
SELECT user_id, 'purchase_without_flag', n FROM pd WHERE user_id NOT IN (SELECT user_id FROM fl)
