-- Uses: resolved_attributes
SELECT RestaurantsDelivery, RestaurantsTakeOut, OutdoorSeating, WiFi,
       count(*) AS fact_rows, coalesce(sum(nbchekin), 0)::BIGINT AS checkins, coalesce(sum(nbtip), 0)::BIGINT AS tips
FROM fact JOIN resolved_attributes USING (attributes_id)
GROUP BY CUBE (RestaurantsDelivery, RestaurantsTakeOut, OutdoorSeating, WiFi)
HAVING count(*) > 0
