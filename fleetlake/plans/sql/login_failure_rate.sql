-- Login attempts, failures and failure rate per day and folded platform.
WITH l AS (SELECT DISTINCT event_uuid, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS d, lower(trim(platform)) AS platform, login_successful FROM logins),
a AS (SELECT d, platform, count(*) AS attempts, count(*) FILTER (WHERE login_successful = false) AS failures FROM l GROUP BY 1, 2)
SELECT d AS event_date, platform, attempts, failures, CAST(CASE WHEN (attempts) = 0 THEN NULL ELSE CAST(sign(failures) * ((2 * abs(CAST((failures) * 100 AS HUGEINT)) + (attempts)) // (2 * (attempts))) AS DECIMAL(38,0)) / 100 END AS DECIMAL(36,2)) AS failure_rate FROM a
