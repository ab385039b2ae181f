-- Uses: restaurant, offered_services, restaurant_category
WITH RECURSIVE item AS (
    SELECT business_id, category AS item FROM restaurant_category
    UNION ALL
    SELECT business_id, item
    FROM (UNPIVOT offered_services ON COLUMNS(* EXCLUDE (business_id)) INTO NAME item VALUE holds)
    WHERE holds
),
held AS (
    SELECT business_id, item AS items, item AS last_item, 1 AS size FROM item
    QUALIFY 20 * count(*) OVER (PARTITION BY item) >= (SELECT count(*) FROM restaurant)
    UNION ALL
    SELECT business_id, held.items || ',' || item, item, size + 1
    FROM held JOIN item USING (business_id)
    WHERE item > last_item
    QUALIFY 20 * count(*) OVER (PARTITION BY held.items, item) >= (SELECT count(*) FROM restaurant)
)
SELECT items, size, count(*) AS restaurants FROM held GROUP BY ALL
