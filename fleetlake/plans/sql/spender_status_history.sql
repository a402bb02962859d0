-- Validity intervals of each user's spender flag.
WITH r AS (SELECT user_id, event_timestamp, event_uuid, user_is_spender,
                  lag(user_is_spender) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_uuid) AS prev
           FROM session_starts WHERE user_id IS NOT NULL AND user_is_spender IS NOT NULL),
c AS (SELECT * FROM r WHERE prev IS NULL OR prev <> user_is_spender)
SELECT user_id, user_is_spender AS is_spender, event_timestamp AS valid_from,
       lead(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_uuid) AS valid_to
FROM c
