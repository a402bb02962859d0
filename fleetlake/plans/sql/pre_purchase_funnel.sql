-- Per registered buyer: battles and successful logins between registration and first purchase.
WITH reg AS (SELECT user_id, min(CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS reg_date FROM registrations GROUP BY user_id),
fp AS (SELECT user_id, min(CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS fp_date FROM iap_purchases WHERE user_id IS NOT NULL GROUP BY user_id),
u AS (SELECT reg.user_id, reg.reg_date, fp.fp_date FROM reg JOIN fp USING (user_id))
SELECT u.user_id,
  (SELECT count(DISTINCT b.event_uuid) FROM battles b WHERE b.user_id = u.user_id
     AND CAST(b.event_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN u.reg_date AND u.fp_date) AS battle_count,
  (SELECT count(DISTINCT l.event_uuid) FROM logins l WHERE l.user_id = u.user_id AND l.login_successful
     AND CAST(l.event_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN u.reg_date AND u.fp_date) AS login_count,
  CAST(u.fp_date - u.reg_date AS BIGINT) AS days_to_first_purchase
FROM u
