-- Per log: rows, events, exact copies, re-deliveries and late arrivals.
SELECT 'session_starts' AS source, count(*) AS row_count, count(DISTINCT event_uuid) AS event_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM session_starts)) AS exact_copy_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM session_starts)) - count(DISTINCT event_uuid) AS redelivery_count,
       CAST(count(*) FILTER (WHERE collect_inserted_timestamp > event_timestamp + INTERVAL 24 HOUR) AS BIGINT) AS late_count
FROM session_starts
UNION ALL
SELECT 'logins' AS source, count(*) AS row_count, count(DISTINCT event_uuid) AS event_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM logins)) AS exact_copy_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM logins)) - count(DISTINCT event_uuid) AS redelivery_count,
       CAST(0 AS BIGINT) AS late_count
FROM logins
UNION ALL
SELECT 'battles' AS source, count(*) AS row_count, count(DISTINCT event_uuid) AS event_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM battles)) AS exact_copy_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM battles)) - count(DISTINCT event_uuid) AS redelivery_count,
       CAST(count(*) FILTER (WHERE collect_inserted_timestamp > event_timestamp + INTERVAL 24 HOUR) AS BIGINT) AS late_count
FROM battles
UNION ALL
SELECT 'iap_purchases' AS source, count(*) AS row_count, count(DISTINCT event_uuid) AS event_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM iap_purchases)) AS exact_copy_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM iap_purchases)) - count(DISTINCT event_uuid) AS redelivery_count,
       CAST(0 AS BIGINT) AS late_count
FROM iap_purchases
UNION ALL
SELECT 'ship_transactions' AS source, count(*) AS row_count, count(DISTINCT event_uuid) AS event_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ship_transactions)) AS exact_copy_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ship_transactions)) - count(DISTINCT event_uuid) AS redelivery_count,
       CAST(count(*) FILTER (WHERE collect_inserted_timestamp > event_timestamp + INTERVAL 24 HOUR) AS BIGINT) AS late_count
FROM ship_transactions
UNION ALL
SELECT 'registrations' AS source, count(*) AS row_count, count(DISTINCT event_uuid) AS event_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM registrations)) AS exact_copy_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM registrations)) - count(DISTINCT event_uuid) AS redelivery_count,
       CAST(count(*) FILTER (WHERE collect_inserted_timestamp > event_timestamp + INTERVAL 24 HOUR) AS BIGINT) AS late_count
FROM registrations
