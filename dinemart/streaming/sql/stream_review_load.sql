-- Uses: distinct_review
SELECT review_id, user_id, r.business_id, r.stars, day AS review_day, state AS etat, city,
       CASE WHEN b.business_id IS NULL THEN 'no_business'
            WHEN day IS NULL THEN 'bad_date'
            WHEN r.stars BETWEEN 1 AND 5 THEN 'ok'
            ELSE 'bad_stars'
       END AS status
FROM distinct_review r LEFT JOIN business b ON b.business_id = r.business_id
