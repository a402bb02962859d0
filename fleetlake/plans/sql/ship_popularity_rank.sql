-- Purchases and sales per ship and day, ranked within the day.
WITH s AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, ship_name,
         count(DISTINCT CASE WHEN sc_amount < 0 THEN event_uuid END) AS purchase_count,
         count(DISTINCT CASE WHEN sc_amount > 0 THEN event_uuid END) AS sale_count
  FROM ship_transactions WHERE ship_name IS NOT NULL GROUP BY 1, 2)
SELECT event_date, ship_name, purchase_count, sale_count,
       (SELECT 1 + count(*) FROM s o WHERE o.event_date = s.event_date AND o.purchase_count > s.purchase_count) AS purchase_rank,
       (SELECT 1 + count(*) FROM s o WHERE o.event_date = s.event_date AND o.sale_count > s.sale_count) AS sale_rank
FROM s
