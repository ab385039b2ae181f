-- Each listing line, with doc null unless it is a JSON object with only white space around it.
SELECT *, CASE WHEN json_valid(bare) THEN CASE WHEN json_type(bare) = 'OBJECT' THEN bare END END AS doc
FROM (SELECT *, regexp_replace(line, '^[[:space:]\pZ\x85]+|[[:space:]\pZ\x85]+$', '', 'g') AS bare FROM business_lines)
