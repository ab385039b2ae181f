WITH token AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT file_id, regexp_extract_all(replace(body, e'\r\n', e'\n'), '[",\n]|[^",\n]+') AS tokens FROM tip_files)
),
outside AS (
    -- A comma or line break separates only after an even number of quotes.
    SELECT *, count_if(token = '"') OVER (PARTITION BY file_id ORDER BY place) % 2 = 0 AS unquoted FROM token
),
numbered AS (
    SELECT *,
           count_if(unquoted AND token = e'\n') OVER so_far AS record_number,
           count_if(unquoted AND token = ',') OVER so_far AS field_number
    FROM outside
    WINDOW so_far AS (PARTITION BY file_id ORDER BY place)
),
field AS (
    SELECT file_id, record_number, field_number,
           string_agg(if(unquoted AND token IN (',', e'\n'), '', token), '' ORDER BY place) AS raw
    FROM numbered
    WHERE record_number > 0
    GROUP BY ALL
),
record AS (
    SELECT file_id,
           list(nullif(replace(regexp_replace(raw, '^"((?:[^"]|"")*)"?$', '\1'), '""', '"'), '')
                ORDER BY field_number) AS f,
           len(f) = 5 AND (f[2] IS NULL OR regexp_full_match(f[2], '[+-]?\d+') AND try_cast(f[2] AS BIGINT) IS NOT NULL)
               AS sound
    FROM field
    GROUP BY file_id, record_number
    HAVING count(*) > 1 OR max(raw) <> ''
)
SELECT file_id, if(sound, 'ok', 'bad') AS status,
       if(sound, f[1], NULL) AS business_id,
       if(sound, try_cast(f[2] AS BIGINT), NULL) AS compliment_count,
       if(sound, f[3], NULL) AS date,
       if(sound, f[4], NULL) AS text,
       if(sound, f[5], NULL) AS user_id
FROM record
