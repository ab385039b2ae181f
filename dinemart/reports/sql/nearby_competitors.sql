-- Uses: restaurant
WITH located AS (
    SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon FROM restaurant
    WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
apart AS (
    SELECT a.business_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
           ))) AS metres
    FROM located a JOIN located b ON b.lat BETWEEN a.lat - 0.0001 AND a.lat + 0.0001
    WHERE a.business_id <> b.business_id
)
SELECT business_id, count(metres) AS competitors, min(metres) AS nearest_metres
FROM located LEFT JOIN (SELECT * FROM apart WHERE metres <= 500) USING (business_id)
GROUP BY 1
