-- Share of users registered in [as_of - 7, as_of] who bought in the same window.
WITH reg AS (SELECT user_id, min(CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS reg_date FROM registrations GROUP BY user_id),
c AS (
  SELECT reg.user_id,
         EXISTS (SELECT 1 FROM iap_purchases p WHERE p.user_id = reg.user_id
                 AND CAST(p.event_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-02' - 7 AND DATE '2026-03-02') AS bought
  FROM reg WHERE reg.reg_date BETWEEN DATE '2026-03-02' - 7 AND DATE '2026-03-02')
SELECT count(*) AS new_user_count, count(*) FILTER (WHERE bought) AS buyer_count,
       CAST(CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(sign(count(*) FILTER (WHERE bought)) * ((2 * abs(CAST((count(*) FILTER (WHERE bought)) * 100 AS HUGEINT)) + (count(*))) // (2 * (count(*)))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(36,2)) AS conversion_rate FROM c
