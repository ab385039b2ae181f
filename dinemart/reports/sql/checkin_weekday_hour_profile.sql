-- Uses: restaurant, checkin_time
WITH counted AS (
    SELECT state, isodow(checked_at)::INT AS weekday, hour(checked_at)::INT AS hour, count(*) AS checkins
    FROM checkin_time JOIN restaurant USING (business_id)
    GROUP BY ALL
)
SELECT *, checkins / sum(checkins) OVER (PARTITION BY state) AS share FROM counted
