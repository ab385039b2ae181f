-- Uses: friendship
WITH degree AS (
    SELECT user_id, count(*) AS n FROM friendship GROUP BY 1
),
closed AS (
    SELECT a.user_id, count(*) AS n
    FROM friendship a
    JOIN friendship b ON a.user_id = b.user_id AND a.friend_id < b.friend_id
    JOIN friendship c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id
    GROUP BY 1
)
SELECT user_id, coalesce(degree.n, 0) AS friend_count, coalesce(closed.n, 0) AS triangles,
       CASE WHEN friend_count >= 2 THEN triangles / (friend_count * (friend_count - 1) / 2) END AS clustering
FROM users LEFT JOIN degree USING (user_id) LEFT JOIN closed USING (user_id)
