-- Uses: resolved_geography, resolved_ambience
WITH flagged AS (
    UNPIVOT (SELECT * FROM fact JOIN resolved_geography USING (geography_id) JOIN resolved_ambience USING (ambience_id))
    ON casual, divey, classy, hipster, intimate, romantic, touristy, trendy, upscale INTO NAME ambience VALUE applies
)
SELECT etat, ambience, count(*) AS fact_rows, coalesce(sum(nbchekin), 0)::BIGINT AS checkins,
       avg(nbchekin) AS mean_checkins, (rank() OVER (PARTITION BY etat ORDER BY checkins DESC))::INT AS state_rank
FROM flagged
WHERE applies
GROUP BY etat, ambience
