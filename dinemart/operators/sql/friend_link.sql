-- Both directions of each pair of users of whom either lists the other.
-- Uses: friend_entry
WITH arc AS (
    SELECT * FROM friend_entry WHERE user_id <> friend_id AND friend_id IN (SELECT user_id FROM users)
)
SELECT user_id, friend_id FROM arc UNION SELECT friend_id, user_id FROM arc
