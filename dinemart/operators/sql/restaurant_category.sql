-- Each restaurant with each of its categories.
-- Uses: restaurant
SELECT DISTINCT business_id, trim(raw, ' ') AS category
FROM (SELECT business_id, unnest(string_split(lower(categories), ',')) AS raw FROM restaurant)
WHERE category <> ''
