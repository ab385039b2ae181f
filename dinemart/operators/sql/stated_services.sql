-- Which services each restaurant's listing mentions.
-- Uses: restaurant
SELECT business_id,
       attributes.OutdoorSeating IS NOT NULL AS OutdoorSeating,
       attributes.RestaurantsDelivery IS NOT NULL AS RestaurantsDelivery,
       attributes.RestaurantsTableService IS NOT NULL AS RestaurantsTableService,
       attributes.RestaurantsTakeOut IS NOT NULL AS RestaurantsTakeOut,
       attributes.RestaurantsGoodForGroups IS NOT NULL AS RestaurantsGoodForGroups,
       attributes.RestaurantsReservations IS NOT NULL AS RestaurantsReservations,
       attributes.GoodForKids IS NOT NULL AS GoodForKids,
       attributes.WiFi IS NOT NULL AS WiFi
FROM restaurant
