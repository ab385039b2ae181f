SELECT user_id, try_cast(regexp_extract(raw, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS year
FROM (SELECT user_id, unnest(string_split(elite, ',')) AS raw FROM users)
WHERE raw <> ''
