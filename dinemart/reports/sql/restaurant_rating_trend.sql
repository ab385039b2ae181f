-- Uses: restaurant, distinct_review
WITH rating AS (
    SELECT business_id, year(day)::INT AS year, stars FROM distinct_review SEMI JOIN restaurant USING (business_id)
    WHERE day IS NOT NULL AND stars BETWEEN 1 AND 5
)
SELECT *,
       (SELECT avg(stars) FROM rating r WHERE r.business_id = y.business_id AND r.year <= y.year) AS running_mean,
       (SELECT avg(stars) FROM rating r WHERE r.business_id = y.business_id AND r.year = y.year - 1) AS previous_mean
FROM (SELECT business_id, year, count(*) AS reviews, avg(stars) AS mean_stars FROM rating GROUP BY ALL) y
