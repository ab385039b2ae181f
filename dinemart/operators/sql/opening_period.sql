-- Each restaurant's stated weekdays; the minutes are null for junk.
-- Uses: restaurant
WITH stated_day AS (
    SELECT business_id,
           unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday,
           unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday,
                   hours.Friday, hours.Saturday, hours.Sunday]) AS text
    FROM restaurant
),
clock AS (
    SELECT *, CASE WHEN regexp_full_match(text, '\d\d?:\d\d?-\d\d?:\d\d?')
                   THEN regexp_extract_all(text, '\d+')::INT[] END AS n
    FROM stated_day
    WHERE text IS NOT NULL
)
SELECT business_id, weekday,
       CASE WHEN n[1] < 24 AND n[2] < 60 AND n[3] < 24 AND n[4] < 60 THEN n[1] * 60 + n[2] END AS opens_minute,
       n[3] * 60 + n[4] - opens_minute + if(n[3] * 60 + n[4] <= opens_minute, 1440, 0) AS open_minutes
FROM clock
