-- Uses: restaurant
SELECT * EXCLUDE (attributes, hours) REPLACE (lower(categories) AS categories) FROM restaurant
