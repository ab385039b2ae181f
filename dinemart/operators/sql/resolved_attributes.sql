-- The attributes ids whose rows all agree.
SELECT * FROM (SELECT DISTINCT * FROM dim_attributes WHERE attributes_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY attributes_id) = 1
