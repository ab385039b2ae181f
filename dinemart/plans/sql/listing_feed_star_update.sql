-- Uses: flat_star, newest_line, newest_restaurant
SELECT * FROM flat_star ANTI JOIN newest_line USING (business_id)
UNION ALL BY NAME
SELECT listed.* EXCLUDE (line_id), true AS complete,
       if(fact.business_id IS NULL, 0, nbchekin) AS nbchekin,
       if(fact.business_id IS NULL, 0, nbtip) AS nbtip
FROM newest_restaurant listed LEFT JOIN fact ON fact.business_id = listed.business_id
