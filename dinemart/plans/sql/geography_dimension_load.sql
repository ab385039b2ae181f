-- Uses: restaurant
SELECT * FROM dim_geographie
UNION ALL
SELECT DISTINCT geography_id, state, city FROM fact JOIN restaurant USING (business_id)
