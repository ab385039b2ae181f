-- The tips of each business.
SELECT left(business_id, 22) AS business_id, count(*) AS tips FROM tip GROUP BY 1
