-- Uses: restaurant, checkin_time
WITH counted AS (
    SELECT state, date_trunc('month', checked_at)::DATE AS month, count(*) AS n
    FROM checkin_time JOIN restaurant USING (business_id)
    GROUP BY ALL
),
calendar AS (
    SELECT state, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM counted
    GROUP BY state
),
filled AS (
    SELECT c.state, c.month, coalesce(n, 0) AS checkins
    FROM calendar c LEFT JOIN counted ON c.state IS NOT DISTINCT FROM counted.state AND c.month = counted.month
)
SELECT state, month, checkins,
       avg(checkins) OVER (PARTITION BY state ORDER BY month ROWS 2 PRECEDING) AS moving_mean,
       lag(checkins, 12) OVER (PARTITION BY state ORDER BY month) AS year_before
FROM filled
