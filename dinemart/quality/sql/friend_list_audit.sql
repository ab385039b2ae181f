-- Uses: friend_entry
WITH judged AS (
    SELECT *,
           CASE WHEN friend_id IN ('', 'None') THEN 'placeholder'
                WHEN friend_id = user_id THEN 'self'
                WHEN friend_id NOT IN (SELECT user_id FROM users) THEN 'unknown'
                WHEN EXISTS (SELECT 1 FROM friend_entry back
                             WHERE back.user_id = e.friend_id AND back.friend_id = e.user_id)
                    THEN 'mutual'
                ELSE 'one_sided'
           END AS kind
    FROM friend_entry e
)
SELECT kind, count(*) AS entries, count(DISTINCT (user_id, friend_id)) AS pairs, count(DISTINCT user_id) AS owners
FROM judged
GROUP BY 1
