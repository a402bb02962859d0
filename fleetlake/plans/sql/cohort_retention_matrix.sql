-- Registration cohorts x days since registration: share with a session that day.
WITH reg AS (SELECT user_id, min(CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE)) AS reg_date FROM registrations GROUP BY user_id),
sd AS (SELECT DISTINCT user_id, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d FROM session_starts WHERE user_id IS NOT NULL),
c AS (SELECT reg_date AS cohort_date, count(*) AS cohort_size FROM reg GROUP BY 1),
grid AS (SELECT c.cohort_date, c.cohort_size, o.day_offset FROM c,
         LATERAL (SELECT unnest(range(0, 30)) AS day_offset) o
         WHERE c.cohort_date + CAST(o.day_offset AS INTEGER) <= DATE '2026-03-02'),
x AS (SELECT g.*, (SELECT count(DISTINCT reg.user_id) FROM reg JOIN sd ON sd.user_id = reg.user_id
                   WHERE reg.reg_date = g.cohort_date AND sd.d = g.cohort_date + CAST(g.day_offset AS INTEGER)) AS retained
      FROM grid g)
SELECT cohort_date, CAST(day_offset AS BIGINT) AS day_offset, cohort_size, retained AS retained_users,
       CAST(CASE WHEN (cohort_size) = 0 THEN NULL ELSE CAST(sign(retained) * ((2 * abs(CAST((retained) * 100 AS HUGEINT)) + (cohort_size)) // (2 * (cohort_size))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(36,2)) AS retention_rate FROM x
