-- Each tip with its cut business id and its day, if any.
SELECT left(business_id, 22) AS business_id, user_id, text, compliment_count,
       try_cast(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS day
FROM tip
