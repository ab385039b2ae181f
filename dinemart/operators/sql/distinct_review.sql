-- Each review once, with its day, if any.
SELECT DISTINCT review_id, user_id, business_id, stars,
       try_cast(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS day
FROM review
