-- Uses: restaurant
WITH extracted AS (
    SELECT * FROM (
        SELECT 'business' AS dump, business_id, NULL AS user_id FROM restaurant
        UNION ALL SELECT 'checkin', business_id, NULL FROM checkin
        UNION ALL SELECT 'tip', left(business_id, 22), user_id FROM tip
        UNION ALL SELECT 'review', business_id, user_id FROM review
    )
    WHERE business_id IN (SELECT business_id FROM restaurant)
),
member AS (SELECT * FROM users WHERE user_id IN (SELECT user_id FROM extracted)),
entry AS (
    SELECT user_id, trim(unnest(pieces), ' ') AS friend_id, generate_subscripts(pieces, 1) AS place
    FROM (SELECT user_id, string_split(friends, ',') AS pieces FROM member)
)
SELECT dump, business_id AS record_id, count(*) AS row_count, NULL::VARCHAR AS friends FROM extracted GROUP BY 1, 2
UNION ALL
SELECT 'users', user_id, 1, coalesce(string_agg(friend_id, ', ' ORDER BY place), 'None')
FROM member LEFT JOIN (SELECT * FROM entry WHERE friend_id IN (SELECT user_id FROM member)) USING (user_id)
GROUP BY user_id
