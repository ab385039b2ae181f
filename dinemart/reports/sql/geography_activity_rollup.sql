-- Uses: resolved_geography
SELECT CASE grouping(etat, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level, etat, city,
       count(*) AS fact_rows, coalesce(sum(nbchekin), 0)::BIGINT AS checkins, coalesce(sum(nbtip), 0)::BIGINT AS tips
FROM fact LEFT JOIN resolved_geography USING (geography_id)
GROUP BY ROLLUP (etat, city)
