WITH pointer AS (
    SELECT 'checkin.business_id' AS reference, p.business_id AS id, t.business_id IS NOT NULL AS known
    FROM checkin p LEFT JOIN business t ON t.business_id = p.business_id
    UNION ALL
    SELECT 'tip.business_id' AS reference, left(p.business_id, 22) AS id, t.business_id IS NOT NULL AS known
    FROM tip p LEFT JOIN business t ON t.business_id = left(p.business_id, 22)
    UNION ALL
    SELECT 'review.business_id' AS reference, p.business_id AS id, t.business_id IS NOT NULL AS known
    FROM review p LEFT JOIN business t ON t.business_id = p.business_id
    UNION ALL
    SELECT 'fact.business_id' AS reference, p.business_id AS id, t.business_id IS NOT NULL AS known
    FROM fact p LEFT JOIN business t ON t.business_id = p.business_id
    UNION ALL
    SELECT 'tip.user_id' AS reference, p.user_id AS id, t.user_id IS NOT NULL AS known
    FROM tip p LEFT JOIN users t ON t.user_id = p.user_id
    UNION ALL
    SELECT 'review.user_id' AS reference, p.user_id AS id, t.user_id IS NOT NULL AS known
    FROM review p LEFT JOIN users t ON t.user_id = p.user_id
)
SELECT reference, count(known) AS row_count, count(known) FILTER (id IS NULL) AS null_rows,
       count(id) FILTER (NOT known) AS orphan_rows, count(DISTINCT id) FILTER (NOT known) AS orphan_ids
FROM unnest(['checkin.business_id', 'tip.business_id', 'review.business_id', 'fact.business_id', 'tip.user_id',
             'review.user_id']) AS expected(reference)
LEFT JOIN pointer USING (reference)
GROUP BY 1
