-- Uses: opening_period, checkin_time
WITH judged AS (
    SELECT business_id,
           EXISTS (
               SELECT 1 FROM opening_period p
               WHERE p.business_id = v.business_id
                 AND hour(checked_at) * 60 + minute(checked_at) + 1440 * ((isodow(checked_at) - weekday + 7) % 7)
                     BETWEEN opens_minute AND opens_minute + open_minutes - 1
           ) AS inside
    FROM checkin_time v
)
SELECT business_id, count(*) AS checkins, count(*) FILTER (NOT inside) AS outside
FROM judged
WHERE business_id IN (SELECT business_id FROM opening_period WHERE opens_minute IS NOT NULL)
GROUP BY 1
