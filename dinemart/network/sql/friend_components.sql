-- Uses: friend_link
WITH RECURSIVE labelled(user_id, component) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM users
    UNION ALL
    SELECT friend_link.friend_id, min(changed.component)
    FROM labelled changed
    JOIN friend_link ON friend_link.user_id = changed.user_id
    JOIN recurring.labelled so_far ON so_far.user_id = friend_link.friend_id
    WHERE changed.component < so_far.component
    GROUP BY 1
)
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS members FROM labelled
