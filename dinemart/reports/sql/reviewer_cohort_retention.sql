-- Uses: dated_tip, distinct_review
WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT user_id,
                 year(try_cast(regexp_extract(trim(member_since, ' '), '^\d{4}-\d\d-\d\d') AS DATE))::INT AS cohort
          FROM users)
)
SELECT cohort, (year(day) - cohort)::INT AS years_since, count(DISTINCT user_id) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM (SELECT user_id, day FROM distinct_review UNION ALL SELECT user_id, day FROM dated_tip) JOIN member USING (user_id)
WHERE year(day) >= cohort
GROUP BY cohort, years_since, cohort_size
