-- Uses: friendship
WITH candidate AS (
    SELECT a.user_id, b.user_id AS friend_id, count(*) AS common_friends
    FROM friendship a JOIN friendship b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
    GROUP BY 1, 2
    HAVING common_friends >= 2
)
SELECT user_id, friend_id AS suggested_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, friend_id))::INT AS position,
       common_friends
FROM candidate ANTI JOIN friendship USING (user_id, friend_id)
QUALIFY position <= 3
