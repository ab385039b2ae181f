-- Uses: usable_line
WITH seen AS (
    SELECT business_id, name, city, state, is_open, dumped_at AS valid_from FROM usable_line
    QUALIFY row_number() OVER (PARTITION BY business_id, dumped_at ORDER BY line_id DESC) = 1
    UNION ALL
    SELECT business_id, name, city, state, is_open, NULL FROM business
),
changed AS (
    SELECT *, json_array(name, city, state, is_open)::VARCHAR AS tracked FROM seen
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
)
SELECT business_id, (row_number() OVER in_time)::INT AS version, name, city, state, is_open,
       valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changed
WINDOW in_time AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)
