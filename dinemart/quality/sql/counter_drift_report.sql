-- Uses: checkin_total, tip_total
WITH compared AS (
    SELECT business_id, 'nbchekin' AS counter, nbchekin AS stored, coalesce(checkins, 0) AS actual
    FROM fact LEFT JOIN checkin_total USING (business_id)
    UNION ALL
    SELECT business_id, 'nbtip', nbtip, coalesce(tips, 0) FROM fact LEFT JOIN tip_total USING (business_id)
)
SELECT *, count(*) AS fact_rows FROM compared
WHERE business_id IS NOT NULL AND stored IS DISTINCT FROM actual
GROUP BY ALL
