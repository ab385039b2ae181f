WITH piece AS (
    SELECT business_id,
           trim(raw, ' ') AS text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_cast(text AS TIMESTAMP)
           END AS checked_at
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS raw FROM checkin WHERE business_id IS NOT NULL)
),
judged AS (
    SELECT business_id,
           CASE WHEN text = '' THEN 'empty'
                WHEN checked_at IS NULL THEN 'unreadable'
                WHEN row_number() OVER (PARTITION BY business_id, checked_at) > 1 THEN 'repeated'
                ELSE 'time'
           END AS kind
    FROM piece
)
SELECT business_id,
       count(*) AS counted,
       count(*) FILTER (kind = 'time') AS times,
       count(*) FILTER (kind = 'empty') AS empty,
       count(*) FILTER (kind = 'unreadable') AS unreadable,
       count(*) FILTER (kind = 'repeated') AS repeated
FROM judged
GROUP BY 1
HAVING counted > times
