-- The ambience ids whose rows all agree.
SELECT * FROM (SELECT DISTINCT * FROM dim_ambience WHERE ambience_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY ambience_id) = 1
