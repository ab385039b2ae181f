-- Uses: restaurant
WITH plain AS (
    SELECT business_id, lower(trim(name, ' ')) AS name, lower(trim(address, ' ')) AS address,
           lower(trim(postal_code, ' ')) AS postal_code
    FROM restaurant
),
neighbours AS (
    SELECT a.business_id AS first_id, b.business_id AS second_id,
           string_split(a.name, '') AS first_name, string_split(b.name, '') AS second_name,
           list_sort(list_distinct(first_name || second_name)) AS alphabet
    FROM plain a JOIN plain b USING (address, postal_code)
    WHERE a.business_id < b.business_id AND '' NOT IN (a.name, b.name, address, postal_code)
)
-- levenshtein counts bytes, so each character is first replaced by a one-byte stand-in.
SELECT first_id, second_id,
       levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN first_name], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN second_name], '')
       )::INT AS edits
FROM neighbours
WHERE edits <= 2
