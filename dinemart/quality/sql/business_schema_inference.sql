-- Uses: line_document
WITH RECURSIVE field AS (
    SELECT line_id, member.key AS path, []::VARCHAR[] AS parents, member.value, member.type
    FROM line_document, json_each(doc) AS member
    UNION ALL
    SELECT line_id, field.path || '.' || member.key, list_append(parents, field.path), member.value, member.type
    FROM field, json_each(field.value) AS member
    WHERE field.type = 'OBJECT'
),
typed AS (
    SELECT path,
           CASE WHEN bool_and(type = 'NULL') THEN 'string'
                WHEN bool_and(type IN ('NULL', 'OBJECT')) THEN 'struct'
                WHEN bool_and(type IN ('NULL', 'ARRAY')) THEN 'array'
                WHEN bool_and(type IN ('NULL', 'BOOLEAN')) THEN 'boolean'
                WHEN bool_and(type = 'NULL' OR type LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL)
                    THEN 'bigint'
                WHEN bool_and(type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                ELSE 'string'
           END AS kind,
           any_value(parents) AS parents,
           count(DISTINCT line_id) FILTER (type <> 'NULL') AS filled
    FROM field
    GROUP BY 1
),
known AS (
    SELECT column_name AS path FROM (DESCRIBE business)
    UNION ALL
    SELECT column_name || '.' || unnest(regexp_extract_all(column_type, '(\w+)"? VARCHAR', 1)) FROM (DESCRIBE business)
)
SELECT path, kind, filled, path IN (SELECT path FROM known) AS declared
FROM typed t
WHERE NOT EXISTS (SELECT 1 FROM typed above WHERE above.kind <> 'struct' AND list_contains(t.parents, above.path))
