-- Each restaurant's ambience flags when None and u'...' are understood.
-- Uses: restaurant
WITH lenient_text AS (
    SELECT business_id,
           regexp_replace(attributes.Ambience, '\bu''', '''', 'g') AS unprefixed,
           replace(regexp_replace(unprefixed, '\bNone\b', 'null', 'g'), '''', '"') AS quoted,
           regexp_replace(regexp_replace(quoted, '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g') AS text,
           CASE WHEN json_valid(text) THEN text END AS doc
    FROM restaurant
)
SELECT business_id,
       coalesce(json_type(doc) = 'OBJECT' AND list_has_all(['BOOLEAN', 'NULL'], json_type(doc, '$.*')), false)
           AS readable,
       readable AND coalesce((doc ->> 'casual') = 'true', false) AS casual,
       readable AND coalesce((doc ->> 'divey') = 'true', false) AS divey,
       readable AND coalesce((doc ->> 'classy') = 'true', false) AS classy,
       readable AND coalesce((doc ->> 'hipster') = 'true', false) AS hipster,
       readable AND coalesce((doc ->> 'intimate') = 'true', false) AS intimate,
       readable AND coalesce((doc ->> 'romantic') = 'true', false) AS romantic,
       readable AND coalesce((doc ->> 'touristy') = 'true', false) AS touristy,
       readable AND coalesce((doc ->> 'trendy') = 'true', false) AS trendy,
       readable AND coalesce((doc ->> 'upscale') = 'true', false) AS upscale
FROM lenient_text
