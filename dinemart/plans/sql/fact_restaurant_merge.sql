-- Uses: restaurant
WITH placed AS (
    SELECT business_id,
           (SELECT min(geography_id) FROM dim_geographie d WHERE d.etat = r.state AND d.city = r.city) AS place_id
    FROM restaurant r
)
SELECT fact.* REPLACE (coalesce(geography_id, place_id) AS geography_id) FROM fact JOIN placed USING (business_id)
UNION ALL
SELECT business_id, place_id, NULL, NULL, 0, 0 FROM placed ANTI JOIN fact USING (business_id)
