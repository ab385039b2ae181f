-- Uses: stated_services
SELECT * FROM dim_attributes
UNION ALL
SELECT DISTINCT attributes_id, stated_services.* EXCLUDE (business_id)
FROM fact JOIN stated_services USING (business_id)
