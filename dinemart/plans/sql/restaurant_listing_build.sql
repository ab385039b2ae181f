-- Uses: restaurant, stated_services, strict_ambience
SELECT business_id, address, city, state AS etat, postal_code,
       stated_services.* EXCLUDE (business_id), strict_ambience.* EXCLUDE (business_id, readable)
FROM restaurant JOIN stated_services USING (business_id) JOIN strict_ambience USING (business_id)
