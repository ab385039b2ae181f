-- Uses: restaurant, checkin_total, tip_total
WITH visited AS (
    SELECT restaurant.*, coalesce(checkins, 0) AS checkins, coalesce(tips, 0) AS tips
    FROM restaurant LEFT JOIN checkin_total USING (business_id) LEFT JOIN tip_total USING (business_id)
)
SELECT business_id, state, city,
       (row_number() OVER (PARTITION BY state, city ORDER BY checkins DESC, tips DESC, business_id))::INT AS position,
       name, checkins, tips
FROM visited
QUALIFY position <= 5
