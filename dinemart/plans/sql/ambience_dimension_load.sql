-- Uses: strict_ambience
SELECT * FROM dim_ambience
UNION ALL
SELECT DISTINCT ambience_id, strict_ambience.* EXCLUDE (business_id, readable)
FROM fact JOIN strict_ambience USING (business_id)
