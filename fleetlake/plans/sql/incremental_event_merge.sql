-- One row per ship-transaction event: the columns of its earliest delivery.
SELECT event_uuid, event_id, event_timestamp, collect_inserted_timestamp, user_id, session_id, ship_name, sc_amount
FROM (SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY collect_inserted_timestamp) AS rn
      FROM ship_transactions)
WHERE rn = 1
