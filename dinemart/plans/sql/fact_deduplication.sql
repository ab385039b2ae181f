SELECT * FROM fact
QUALIFY business_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY business_id
    ORDER BY list_count([geography_id, ambience_id, attributes_id, nbchekin, nbtip]) DESC,
             nbchekin DESC NULLS LAST, nbtip DESC NULLS LAST,
             geography_id DESC NULLS LAST, ambience_id DESC NULLS LAST, attributes_id DESC NULLS LAST
)
