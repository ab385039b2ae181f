-- The geography ids whose rows all agree.
SELECT * FROM (SELECT DISTINCT * FROM dim_geographie WHERE geography_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY geography_id) = 1
