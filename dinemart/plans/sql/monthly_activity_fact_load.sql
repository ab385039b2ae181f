-- Uses: restaurant, checkin_time, dated_tip, distinct_review
SELECT business_id, date_trunc('month', day)::DATE AS month,
       count(*) FILTER (kind = 'checkin') AS checkins,
       count(*) FILTER (kind = 'tip') AS tips,
       count(*) FILTER (kind = 'review') AS reviews,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars,
       if(min(day) < DATE '2023-07-01', 1, 2) AS load_run
FROM (
    SELECT business_id, checked_at::DATE AS day, 'checkin' AS kind, NULL AS stars FROM checkin_time
    UNION ALL SELECT business_id, day, 'tip', NULL FROM dated_tip
    UNION ALL SELECT business_id, day, 'review', stars FROM distinct_review
)
WHERE day IS NOT NULL AND business_id IN (SELECT business_id FROM restaurant)
GROUP BY 1, 2
