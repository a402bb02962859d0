-- Join keys produced by two or more distinct (session_id, user_id) pairs.
SELECT session_id || user_id AS join_key, count(DISTINCT (session_id, user_id)) AS pair_count
FROM session_starts WHERE session_id || user_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (session_id, user_id)) >= 2
