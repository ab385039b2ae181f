SELECT DISTINCT user_id, trim(piece, ' ') AS friend_id
FROM (SELECT user_id, unnest(string_split(friends, ',')) AS piece FROM users)
WHERE friend_id <> user_id AND friend_id IN (SELECT user_id FROM users)
