-- Uses: line_document
WITH seen AS (
    SELECT doc ->> 'business_id' AS business_id, doc ->> 'name' AS name, doc ->> 'city' AS city,
           doc ->> 'state' AS state,
           CASE WHEN json_type(doc, 'is_open') <> 'VARCHAR' THEN try_cast(doc ->> 'is_open' AS BIGINT) END AS is_open,
           dumped_at
    FROM line_document
    WHERE json_type(doc, 'business_id') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY business_id, dumped_at ORDER BY line_id DESC) = 1
    UNION ALL
    SELECT business_id, name, city, state, is_open, NULL FROM business
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY dumped_at NULLS FIRST) AS number FROM seen
)
SELECT later.dumped_at,
       count(*) FILTER (later.number = 1) AS added,
       count(*) FILTER (later.number > 1 AND later.name IS DISTINCT FROM earlier.name) AS renamed,
       count(*) FILTER (
           later.number > 1 AND (later.city, later.state) IS DISTINCT FROM (earlier.city, earlier.state)
       ) AS moved,
       count(*) FILTER (earlier.is_open = 1 AND later.is_open = 0) AS closed,
       count(*) FILTER (earlier.is_open = 0 AND later.is_open = 1) AS reopened
FROM numbered later
LEFT JOIN numbered earlier ON earlier.business_id = later.business_id AND earlier.number = later.number - 1
WHERE later.dumped_at IS NOT NULL
  AND (later.number = 1 OR (later.name, later.city, later.state, later.is_open)
       IS DISTINCT FROM (earlier.name, earlier.city, earlier.state, earlier.is_open))
GROUP BY 1
