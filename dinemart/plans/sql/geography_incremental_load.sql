-- Uses: restaurant
SELECT geography_id, state AS etat, city FROM fact JOIN restaurant USING (business_id)
EXCEPT
SELECT * FROM dim_geographie
