SELECT user_id, name, review_count,
       CASE WHEN regexp_matches(trim(member_since, ' '), '^\d{4}($|-\d\d?($|-\d\d?($|[ T])))')
            THEN try_strptime(regexp_extract(member_since, '[\d-]+'), ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE
       END AS member_since,
       fans, average_stars
FROM users
