-- Both directions of each pair of users who list each other.
-- Uses: friend_entry
SELECT user_id, friend_id FROM friend_entry WHERE user_id <> friend_id
INTERSECT
SELECT friend_id, user_id FROM friend_entry
