WITH entry AS (
    SELECT user_id, trim(unnest(string_split(elite, ',')), ' ') AS text FROM users
)
SELECT DISTINCT user_id, if(text = '20', 2020, try_cast(text AS INT)) AS year
FROM entry
WHERE regexp_full_match(text, '20|[1-9]\d{3}')
