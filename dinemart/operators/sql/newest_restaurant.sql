-- The businesses whose newest usable line is a restaurant's, with that line's place and flags.
-- Uses: newest_line
WITH listed AS (
    SELECT *,
           replace(doc ->> '$.attributes.Ambience', '''', '"') AS quoted,
           regexp_replace(regexp_replace(quoted, '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g') AS text,
           CASE WHEN json_valid(text) THEN text END AS parsed,
           CASE WHEN list_has_all(['BOOLEAN', 'NULL'], json_type(parsed, '$.*')) THEN parsed END AS ambience
    FROM newest_line
    WHERE contains(lower(categories), 'restaurant')
)
SELECT business_id, line_id, city, state AS etat,
       (doc ->> '$.attributes.OutdoorSeating') IS NOT NULL AS OutdoorSeating,
       (doc ->> '$.attributes.RestaurantsDelivery') IS NOT NULL AS RestaurantsDelivery,
       (doc ->> '$.attributes.RestaurantsTableService') IS NOT NULL AS RestaurantsTableService,
       (doc ->> '$.attributes.RestaurantsTakeOut') IS NOT NULL AS RestaurantsTakeOut,
       (doc ->> '$.attributes.RestaurantsGoodForGroups') IS NOT NULL AS RestaurantsGoodForGroups,
       (doc ->> '$.attributes.RestaurantsReservations') IS NOT NULL AS RestaurantsReservations,
       (doc ->> '$.attributes.GoodForKids') IS NOT NULL AS GoodForKids,
       (doc ->> '$.attributes.WiFi') IS NOT NULL AS WiFi,
       coalesce((ambience ->> 'casual') = 'true', false) AS casual,
       coalesce((ambience ->> 'divey') = 'true', false) AS divey,
       coalesce((ambience ->> 'classy') = 'true', false) AS classy,
       coalesce((ambience ->> 'hipster') = 'true', false) AS hipster,
       coalesce((ambience ->> 'intimate') = 'true', false) AS intimate,
       coalesce((ambience ->> 'romantic') = 'true', false) AS romantic,
       coalesce((ambience ->> 'touristy') = 'true', false) AS touristy,
       coalesce((ambience ->> 'trendy') = 'true', false) AS trendy,
       coalesce((ambience ->> 'upscale') = 'true', false) AS upscale
FROM listed
