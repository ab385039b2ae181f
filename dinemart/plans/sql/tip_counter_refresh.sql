-- Uses: tip_total
SELECT fact.* REPLACE (if(fact.business_id IS NULL, nbtip, coalesce(tips, 0)) AS nbtip)
FROM fact LEFT JOIN (SELECT * FROM tip_total WHERE business_id <> '') USING (business_id)
