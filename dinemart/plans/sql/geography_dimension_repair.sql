-- Uses: restaurant
WITH supported AS (
    SELECT d.*,
           (SELECT count(*) FROM fact f JOIN restaurant r USING (business_id)
            WHERE f.geography_id = d.geography_id
              AND r.state IS NOT DISTINCT FROM d.etat
              AND r.city IS NOT DISTINCT FROM d.city) AS support
    FROM (SELECT DISTINCT * FROM dim_geographie WHERE geography_id IS NOT NULL) d
)
SELECT * FROM supported
QUALIFY row_number() OVER (PARTITION BY geography_id ORDER BY support DESC, etat NULLS LAST, city NULLS LAST) = 1
