-- Which services each restaurant's listing says yes to.
-- Uses: restaurant
SELECT business_id,
       coalesce(lower(regexp_replace(attributes.OutdoorSeating, '^u?''(.*)''$', '\1')) = 'true', false)
           AS OutdoorSeating,
       coalesce(lower(regexp_replace(attributes.RestaurantsDelivery, '^u?''(.*)''$', '\1')) = 'true', false)
           AS RestaurantsDelivery,
       coalesce(lower(regexp_replace(attributes.RestaurantsTableService, '^u?''(.*)''$', '\1')) = 'true', false)
           AS RestaurantsTableService,
       coalesce(lower(regexp_replace(attributes.RestaurantsTakeOut, '^u?''(.*)''$', '\1')) = 'true', false)
           AS RestaurantsTakeOut,
       coalesce(lower(regexp_replace(attributes.RestaurantsGoodForGroups, '^u?''(.*)''$', '\1')) = 'true', false)
           AS RestaurantsGoodForGroups,
       coalesce(lower(regexp_replace(attributes.RestaurantsReservations, '^u?''(.*)''$', '\1')) = 'true', false)
           AS RestaurantsReservations,
       coalesce(lower(regexp_replace(attributes.GoodForKids, '^u?''(.*)''$', '\1')) = 'true', false)
           AS GoodForKids,
       coalesce(lower(regexp_replace(attributes.WiFi, '^u?''(.*)''$', '\1')) IN ('true', 'free'), false)
           AS WiFi
FROM restaurant
