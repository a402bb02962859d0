-- Daily gross revenue against revenue without sandbox, free-trial, unvalidated and refund rows.
WITH pe AS (SELECT DISTINCT event_uuid, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, usd_cost, is_sandbox, validated, is_freetrial FROM iap_purchases)
SELECT d AS purchase_date, CAST(coalesce(sum(usd_cost), 0) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(coalesce(sum(usd_cost) FILTER (WHERE NOT coalesce(is_sandbox, false) AND validated AND usd_cost > 0
            AND coalesce(lower(trim(is_freetrial)) NOT IN ('true', '1'), true)), 0) AS DECIMAL(28,2)) AS net_revenue
FROM pe GROUP BY 1
