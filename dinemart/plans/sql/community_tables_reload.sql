SELECT 'user' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS user_count FROM users
UNION ALL
SELECT 'friend', count(*), count(DISTINCT user_id)
FROM (SELECT user_id, unnest(string_split(friends, ',')) AS raw FROM users) WHERE raw <> 'None'
UNION ALL
SELECT 'elite', count(*), count(DISTINCT user_id)
FROM (SELECT user_id, unnest(string_split(elite, ',')) AS raw FROM users) WHERE raw <> ''
UNION ALL
SELECT 'review', count(*), count(DISTINCT user_id) FROM review
