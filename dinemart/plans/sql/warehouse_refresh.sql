-- Uses: restaurant, stated_services, strict_ambience, checkin_total, tip_total
WITH new_place AS (
    SELECT DISTINCT geography_id, state, city FROM fact JOIN restaurant USING (business_id)
),
new_ambience AS (
    SELECT DISTINCT ambience_id, strict_ambience.* EXCLUDE (business_id, readable)
    FROM fact JOIN strict_ambience USING (business_id)
),
new_attributes AS (
    SELECT DISTINCT attributes_id, stated_services.* EXCLUDE (business_id)
    FROM fact JOIN stated_services USING (business_id)
)
SELECT 'fact' AS table_name, count(*) AS rows_before, count(*) AS rows_after,
       coalesce(sum(if(fact.business_id IS NULL, nbchekin, c.checkins)), 0)::BIGINT AS checkins,
       coalesce(sum(if(fact.business_id IS NULL, nbtip, t.tips)), 0)::BIGINT AS tips
FROM fact
LEFT JOIN checkin_total c USING (business_id)
LEFT JOIN (SELECT * FROM tip_total WHERE business_id <> '') t USING (business_id)
UNION ALL
SELECT 'dim_geographie', count(*), count(*) + (SELECT count(*) FROM new_place), NULL, NULL FROM dim_geographie
UNION ALL
SELECT 'dim_ambience', count(*), count(*) + (SELECT count(*) FROM new_ambience), NULL, NULL FROM dim_ambience
UNION ALL
SELECT 'dim_attributes', count(*), count(*) + (SELECT count(*) FROM new_attributes), NULL, NULL FROM dim_attributes
