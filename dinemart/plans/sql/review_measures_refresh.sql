-- Uses: distinct_review
WITH measures AS (
    SELECT business_id, count(*) AS reviews, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars,
           max(day) AS last_review
    FROM distinct_review
    GROUP BY 1
)
SELECT fact.*, coalesce(reviews, 0) AS nbreview, mean_stars, last_review
FROM fact LEFT JOIN measures USING (business_id)
