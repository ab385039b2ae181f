-- Uses: restaurant, dated_tip
WITH windowed AS (
    SELECT state, day - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, compliment_count
    FROM dated_tip JOIN restaurant USING (business_id)
    WHERE day IS NOT NULL
)
SELECT state, window_start, count(*) AS tips, coalesce(sum(compliment_count), 0)::BIGINT AS compliments
FROM windowed
GROUP BY ALL
