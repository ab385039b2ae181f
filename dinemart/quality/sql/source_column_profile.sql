-- One row that is not stored is added to each table, so that an empty table is profiled too.
WITH cell AS (
    SELECT 'business' AS table_name, column_name, value, stored
    FROM (SELECT *, true AS stored FROM business UNION ALL BY NAME SELECT NULL AS stored)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (business_id, name, address, city, state, postal_code, categories))
    UNION ALL
    SELECT 'checkin' AS table_name, column_name, value, stored
    FROM (SELECT *, true AS stored FROM checkin UNION ALL BY NAME SELECT NULL AS stored)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (business_id, date))
    UNION ALL
    SELECT 'tip' AS table_name, column_name, value, stored
    FROM (SELECT *, true AS stored FROM tip UNION ALL BY NAME SELECT NULL AS stored)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (business_id, date, text, user_id))
    UNION ALL
    SELECT 'users' AS table_name, column_name, value, stored
    FROM (SELECT *, true AS stored FROM users UNION ALL BY NAME SELECT NULL AS stored)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (user_id, name, member_since, elite, friends))
    UNION ALL
    SELECT 'review' AS table_name, column_name, value, stored
    FROM (SELECT *, true AS stored FROM review UNION ALL BY NAME SELECT NULL AS stored)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (review_id, user_id, business_id, text, date))
)
SELECT table_name, column_name, count(stored) AS row_count, count(stored) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length
FROM cell
GROUP BY ALL
