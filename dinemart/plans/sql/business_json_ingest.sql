-- Uses: line_document, usable_line
SELECT line_id,
       CASE WHEN d.doc IS NULL THEN 'malformed' WHEN business_id IS NULL THEN 'no_key' ELSE 'ok' END AS status,
       business_id, name, city, state, stars, review_count, is_open, categories,
       u.doc ->> '$.attributes.WiFi' AS wifi,
       u.doc ->> '$.attributes.Ambience' AS ambience,
       u.doc ->> '$.hours.Monday' AS monday_hours
FROM line_document d LEFT JOIN usable_line u USING (line_id)
WHERE regexp_matches(line, '[^[:space:]\pZ\x85]')
