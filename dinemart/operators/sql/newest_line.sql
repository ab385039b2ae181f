-- The newest usable line of each business.
-- Uses: usable_line
SELECT * FROM usable_line
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY dumped_at DESC, line_id DESC) = 1
