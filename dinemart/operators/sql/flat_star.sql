-- Each fact row with the place and flags that its ids resolve to.
-- Uses: resolved_geography, resolved_ambience, resolved_attributes
SELECT business_id, etat, city, nbchekin, nbtip,
       resolved_geography.geography_id IS NOT NULL AND resolved_ambience.ambience_id IS NOT NULL
           AND resolved_attributes.attributes_id IS NOT NULL AS complete,
       coalesce(casual, false) AS casual,
       coalesce(divey, false) AS divey,
       coalesce(classy, false) AS classy,
       coalesce(hipster, false) AS hipster,
       coalesce(intimate, false) AS intimate,
       coalesce(romantic, false) AS romantic,
       coalesce(touristy, false) AS touristy,
       coalesce(trendy, false) AS trendy,
       coalesce(upscale, false) AS upscale,
       coalesce(OutdoorSeating, false) AS OutdoorSeating,
       coalesce(RestaurantsDelivery, false) AS RestaurantsDelivery,
       coalesce(RestaurantsTableService, false) AS RestaurantsTableService,
       coalesce(RestaurantsTakeOut, false) AS RestaurantsTakeOut,
       coalesce(RestaurantsGoodForGroups, false) AS RestaurantsGoodForGroups,
       coalesce(RestaurantsReservations, false) AS RestaurantsReservations,
       coalesce(GoodForKids, false) AS GoodForKids,
       coalesce(WiFi, false) AS WiFi
FROM fact
LEFT JOIN resolved_geography USING (geography_id)
LEFT JOIN resolved_ambience USING (ambience_id)
LEFT JOIN resolved_attributes USING (attributes_id)
