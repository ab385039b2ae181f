-- Uses: restaurant, checkin_time, distinct_review
WITH daily AS (
    SELECT business_id, checked_at::DATE AS day, count(*) AS n FROM checkin_time GROUP BY ALL
)
SELECT review_id, r.business_id, stars, r.day AS review_day,
       coalesce(sum(n) FILTER (d.day < r.day), 0)::BIGINT AS checkins_before,
       coalesce(sum(n) FILTER (d.day > r.day), 0)::BIGINT AS checkins_after
FROM distinct_review r LEFT JOIN daily d ON d.business_id = r.business_id AND d.day BETWEEN r.day - 30 AND r.day + 30
WHERE r.day IS NOT NULL AND r.business_id IN (SELECT business_id FROM restaurant)
GROUP BY ALL
