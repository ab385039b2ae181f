-- Uses: stated_services, offered_services, strict_ambience, lenient_ambience
WITH current_rule AS (
    UNPIVOT (SELECT * FROM stated_services JOIN strict_ambience USING (business_id))
    ON COLUMNS(* EXCLUDE (business_id, readable)) INTO NAME flag VALUE holds
),
repaired_rule AS (
    UNPIVOT (SELECT * FROM offered_services JOIN lenient_ambience USING (business_id))
    ON COLUMNS(* EXCLUDE (business_id, readable)) INTO NAME flag VALUE holds
)
SELECT flag, count(*) FILTER (c.holds) AS current_true, count(*) FILTER (r.holds) AS repaired_true,
       count(*) FILTER (c.holds <> r.holds) AS changed
FROM (SELECT column_name AS flag FROM (DESCRIBE FROM stated_services JOIN strict_ambience USING (business_id)))
LEFT JOIN current_rule c USING (flag)
LEFT JOIN repaired_rule r USING (business_id, flag)
WHERE flag NOT IN ('business_id', 'readable')
GROUP BY 1
