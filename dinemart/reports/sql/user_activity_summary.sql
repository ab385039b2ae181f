-- Uses: dated_tip, distinct_review, friend_entry
WITH listing AS (
    SELECT user_id, count(DISTINCT friend_id) AS listed FROM friend_entry WHERE friend_id NOT IN ('', 'None', user_id)
    GROUP BY 1
),
activity AS (
    SELECT user_id, count(*) FILTER (kind = 'review') AS reviews, count(*) FILTER (kind = 'tip') AS tips,
           count(DISTINCT business_id) AS businesses, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT 'review' AS kind, user_id, business_id, day FROM distinct_review
          UNION ALL
          SELECT 'tip', user_id, business_id, day FROM dated_tip)
    GROUP BY 1
)
SELECT user_id, coalesce(listed, 0) AS friend_count, coalesce(a.reviews, 0) AS reviews, coalesce(a.tips, 0) AS tips,
       coalesce(a.businesses, 0) AS businesses, first_day, last_day
FROM users LEFT JOIN listing USING (user_id) LEFT JOIN activity a USING (user_id)
