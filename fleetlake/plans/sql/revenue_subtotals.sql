-- All eight sets of groups, from single combinations to the grand total.
WITH bought AS (
  SELECT DISTINCT ON (event_uuid) event_uuid, user_id, usd_cost, product_name,
         upper(regexp_replace(payment_country, '^\s+|\s+$', '', 'g')) AS country,
         lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')) AS platform
  FROM iap_purchases
)
SELECT grouping(country) = 1 AS all_countries, grouping(platform) = 1 AS all_platforms, grouping(product_name) = 1 AS all_products,
       country, platform, product_name, count(*) AS purchase_count, count(DISTINCT user_id) AS buyer_count,
       sum(usd_cost)::DECIMAL(28, 2) AS revenue
FROM bought GROUP BY CUBE (country, platform, product_name)
