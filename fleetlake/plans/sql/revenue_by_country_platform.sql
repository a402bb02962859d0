-- Purchases, buyers and revenue per trimmed upper-case country and trimmed lower-case platform.
WITH pe AS (SELECT DISTINCT event_uuid, user_id, usd_cost, upper(trim(payment_country)) AS country,
                   lower(trim(platform)) AS platform FROM iap_purchases)
SELECT country, platform, count(*) AS purchase_count, count(DISTINCT user_id) AS buyer_count,
       CAST(sum(usd_cost) AS DECIMAL(28,2)) AS revenue
FROM pe GROUP BY 1, 2
