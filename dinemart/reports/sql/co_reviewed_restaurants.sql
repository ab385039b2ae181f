-- Uses: restaurant
WITH reviewer AS (
    SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS reviewers
    FROM (SELECT DISTINCT business_id, user_id FROM review SEMI JOIN restaurant USING (business_id))
    WHERE user_id IS NOT NULL
),
pair AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS shared,
           shared / (a.reviewers + b.reviewers - shared) AS similarity
    FROM reviewer a JOIN reviewer b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.reviewers, b.reviewers
    HAVING shared >= 2
)
SELECT business_id, other_id,
       (row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_id))::INT AS position,
       shared, similarity
FROM pair
QUALIFY position <= 5
