SELECT regexp_replace(split_part(line, ',', 1), '^"(.*)"$', '\1') AS business_id, count(*) AS line_count
FROM (SELECT unnest(string_split_regex(body, '\r?\n')[2:]) AS line FROM tip_files)
WHERE length(business_id) = 22
GROUP BY 1
