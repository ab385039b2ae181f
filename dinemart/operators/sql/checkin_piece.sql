-- Every piece of every check-in list, with its time if it is one.
SELECT business_id,
       trim(raw, ' ') AS text,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(text AS TIMESTAMP)
       END AS checked_at
FROM (SELECT business_id, unnest(string_split(date, ',')) AS raw FROM checkin)
