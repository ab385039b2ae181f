-- Uses: restaurant_category, distinct_review
SELECT category, count(DISTINCT business_id) AS restaurants,
       count(*) FILTER (stars = 1) AS stars_1,
       count(*) FILTER (stars = 2) AS stars_2,
       count(*) FILTER (stars = 3) AS stars_3,
       count(*) FILTER (stars = 4) AS stars_4,
       count(*) FILTER (stars = 5) AS stars_5,
       avg(stars) AS mean_stars
FROM restaurant_category LEFT JOIN (SELECT * FROM distinct_review WHERE stars IN (1, 2, 3, 4, 5)) USING (business_id)
GROUP BY 1
