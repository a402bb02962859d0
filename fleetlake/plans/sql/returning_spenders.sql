-- Session users absent from registrations, and those flagged spenders on some session.
WITH u AS (SELECT user_id, bool_or(coalesce(user_is_spender, false)) AS sp FROM session_starts
           WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM registrations) GROUP BY user_id)
SELECT count(*) AS returning_user_count, count(*) FILTER (WHERE sp) AS returning_spender_count FROM u
