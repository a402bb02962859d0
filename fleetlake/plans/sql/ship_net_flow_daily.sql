-- Ships bought, sold and granted per ship and day, with the net soft-currency flow.
WITH e AS (SELECT DISTINCT event_uuid, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, ship_name, sc_amount FROM ship_transactions WHERE ship_name IS NOT NULL)
SELECT d AS event_date, ship_name, count(*) FILTER (WHERE sc_amount < 0) AS bought,
       count(*) FILTER (WHERE sc_amount > 0) AS sold, count(*) FILTER (WHERE sc_amount = 0) AS granted,
       CAST(coalesce(sum(sc_amount), 0) AS BIGINT) AS net_sc_amount
FROM e GROUP BY 1, 2
