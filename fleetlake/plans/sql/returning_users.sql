-- Session rows whose user id is absent from registrations; NULL user ids kept.
SELECT user_id, user_geo_location, user_is_spender, session_id || user_id AS join_key
FROM session_starts s
WHERE NOT EXISTS (SELECT 1 FROM registrations r WHERE r.user_id = s.user_id)
