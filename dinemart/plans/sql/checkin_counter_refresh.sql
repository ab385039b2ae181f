-- Uses: checkin_total
SELECT fact.* REPLACE (if(fact.business_id IS NULL, nbchekin, coalesce(checkins, 0)) AS nbchekin)
FROM fact LEFT JOIN checkin_total USING (business_id)
