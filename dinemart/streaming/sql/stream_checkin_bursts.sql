-- Uses: checkin_time
WITH marked AS (
    SELECT *, coalesce(checked_at > lag(checked_at) OVER in_time + INTERVAL 30 MINUTE, true) AS opens_run
    FROM checkin_time
    WHERE business_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY business_id ORDER BY checked_at)
)
SELECT business_id, min(checked_at) AS started_at, max(checked_at) AS ended_at, count(*) AS checkins
FROM (SELECT *, count_if(opens_run) OVER (PARTITION BY business_id ORDER BY checked_at) AS run FROM marked)
GROUP BY business_id, run
HAVING checkins >= 3
