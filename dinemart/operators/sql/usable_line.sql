-- The listing lines that have a string business id, with their main fields.
-- Uses: line_document
SELECT line_id, dumped_at, doc,
       doc ->> 'business_id' AS business_id,
       doc ->> 'name' AS name,
       doc ->> 'city' AS city,
       doc ->> 'state' AS state,
       CASE WHEN json_type(doc, 'stars') <> 'VARCHAR' THEN try_cast(doc ->> 'stars' AS DOUBLE) END AS stars,
       CASE WHEN json_type(doc, 'review_count') <> 'VARCHAR' THEN try_cast(doc ->> 'review_count' AS BIGINT) END
           AS review_count,
       CASE WHEN json_type(doc, 'is_open') <> 'VARCHAR' THEN try_cast(doc ->> 'is_open' AS BIGINT) END AS is_open,
       doc ->> 'categories' AS categories
FROM line_document
WHERE json_type(doc, 'business_id') = 'VARCHAR'
