-- Ships acquired (bought or granted), sold and net held per user and ship.
WITH e AS (SELECT DISTINCT event_uuid, user_id, ship_name, sc_amount FROM ship_transactions
           WHERE user_id IS NOT NULL AND ship_name IS NOT NULL)
SELECT user_id, ship_name, count(*) FILTER (WHERE sc_amount <= 0) AS acquired,
       count(*) FILTER (WHERE sc_amount > 0) AS sold,
       count(*) FILTER (WHERE sc_amount <= 0) - count(*) FILTER (WHERE sc_amount > 0) AS net_held
FROM e GROUP BY 1, 2
