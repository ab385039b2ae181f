-- Uses: distinct_review
WITH member AS (
    SELECT user_id, [if(trim(raw, ' ') = '20', '2020', trim(raw, ' ')) FOR raw IN string_split(elite, ',')] AS years
    FROM users
)
SELECT year(day)::INT AS year, coalesce(list_contains(years, year(day)::VARCHAR), false) AS is_elite,
       count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(stars) AS mean_stars,
       avg((stars IN (1, 5))::INT) AS extreme_share
FROM distinct_review JOIN member USING (user_id)
WHERE day IS NOT NULL AND stars BETWEEN 1 AND 5
GROUP BY 1, 2
