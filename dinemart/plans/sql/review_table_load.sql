SELECT * EXCLUDE (date),
       CASE WHEN regexp_matches(trim(date, ' '), '^\d{4}($|-\d\d?($|-\d\d?($|[ T])))')
            THEN try_strptime(regexp_extract(date, '[\d-]+'), ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE
       END AS date
FROM review
