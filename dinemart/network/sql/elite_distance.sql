-- Uses: friend_link
WITH RECURSIVE reached(user_id, hops, nearest_elite) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM users
    WHERE list_bool_or([regexp_full_match(trim(raw, ' '), '[0-9]+') FOR raw IN string_split(elite, ',')])
    UNION ALL
    SELECT friend_link.friend_id, min(hops) + 1, min(nearest_elite)
    FROM reached JOIN friend_link USING (user_id)
    WHERE friend_link.friend_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY 1
)
SELECT user_id, hops, nearest_elite FROM users LEFT JOIN reached USING (user_id)
