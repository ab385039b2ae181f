-- Uses: restaurant, distinct_review, friendship
WITH first_visit AS (
    SELECT user_id, business_id, min(day) AS day FROM distinct_review SEMI JOIN restaurant USING (business_id)
    WHERE user_id IS NOT NULL AND day IS NOT NULL
    GROUP BY 1, 2
),
led AS (
    SELECT DISTINCT mine.business_id, mine.user_id
    FROM first_visit mine
    JOIN friendship ON friendship.user_id = mine.user_id
    JOIN first_visit theirs ON theirs.user_id = friendship.friend_id AND theirs.business_id = mine.business_id
    WHERE mine.day - theirs.day BETWEEN 1 AND 30
)
SELECT business_id, count(*) AS reviewers, count(led.user_id) AS led_reviewers
FROM first_visit LEFT JOIN led USING (business_id, user_id)
GROUP BY 1
