WITH held AS (
    SELECT 'dim_geographie' AS dimension, geography_id AS id, count(*) AS copies, count(DISTINCT d) AS forms
    FROM dim_geographie d GROUP BY 2
    UNION ALL
    SELECT 'dim_ambience' AS dimension, ambience_id AS id, count(*) AS copies, count(DISTINCT d) AS forms
    FROM dim_ambience d GROUP BY 2
    UNION ALL
    SELECT 'dim_attributes' AS dimension, attributes_id AS id, count(*) AS copies, count(DISTINCT d) AS forms
    FROM dim_attributes d GROUP BY 2
),
used AS (
    SELECT 'dim_geographie' AS dimension, geography_id AS id, count(*) AS uses FROM fact GROUP BY 2
    UNION ALL
    SELECT 'dim_ambience' AS dimension, ambience_id AS id, count(*) AS uses FROM fact GROUP BY 2
    UNION ALL
    SELECT 'dim_attributes' AS dimension, attributes_id AS id, count(*) AS uses FROM fact GROUP BY 2
)
SELECT dimension, id, coalesce(copies, 0) AS dim_rows, coalesce(forms, 0) AS variants, coalesce(uses, 0) AS fact_rows,
       CASE WHEN dim_rows = 0 THEN 'missing'
            WHEN variants > 1 THEN 'conflicting'
            WHEN dim_rows > 1 THEN 'repeated'
            WHEN fact_rows = 0 THEN 'unused'
            ELSE 'ok'
       END AS status
FROM held FULL JOIN used USING (dimension, id)
WHERE id IS NOT NULL
