WITH lost AS (
    SELECT business_id AS written_id, count(*) AS tips, left(trim(business_id, ' '), 22) AS remnant
    FROM tip
    WHERE business_id IS NOT NULL AND left(business_id, 22) NOT IN (SELECT business_id FROM business)
    GROUP BY business_id
),
matched AS (
    SELECT written_id, tips, remnant, if(count(business_id) = 1, min(business_id), NULL) AS business_id
    FROM lost
    LEFT JOIN business ON remnant <> '' AND starts_with(lower(business_id), lower(remnant))
    GROUP BY 1, 2, 3
)
SELECT written_id, tips, business_id,
       CASE WHEN remnant = business_id THEN 'padded'
            WHEN lower(remnant) = lower(business_id) THEN 'case'
            WHEN business_id IS NOT NULL THEN 'cut_short'
       END AS damage,
       length(remnant)::INTEGER AS remnant_length
FROM matched
