-- Uses: newest_line
SELECT business_id, name, city, state, stars, review_count, is_open, categories, line_id,
       if(business_id IN (SELECT business_id FROM business), 'replaced', 'inserted') AS origin
FROM newest_line
UNION ALL
SELECT business_id, name, city, state, stars, review_count, is_open, categories, NULL, 'kept'
FROM business ANTI JOIN newest_line USING (business_id)
