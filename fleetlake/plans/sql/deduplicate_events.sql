-- One battles row per event_uuid: the delivery with the earliest collect time.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_uuid ORDER BY collect_inserted_timestamp) AS rn FROM battles)
WHERE rn = 1
