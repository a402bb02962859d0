-- Distinct battles per registered user and day offset for horizons 1, 3, 7 and 14.
WITH reg AS (SELECT user_id, min(CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS reg_date FROM registrations GROUP BY user_id), h(horizon_days) AS (VALUES (1), (3), (7), (14)),
grid AS (SELECT h.horizon_days, reg.user_id, reg.reg_date, o.day_offset
         FROM h CROSS JOIN reg CROSS JOIN LATERAL (SELECT unnest(range(h.horizon_days)) AS day_offset) o)
SELECT CAST(g.horizon_days AS BIGINT) AS horizon_days, g.user_id, CAST(g.day_offset AS BIGINT) AS day_offset,
       (SELECT count(DISTINCT b.event_id) FROM battles b
        WHERE b.user_id = g.user_id AND CAST(b.event_timestamp AT TIME ZONE 'UTC' AS DATE) = g.reg_date + CAST(g.day_offset AS INTEGER)) AS battle_count
FROM grid g
