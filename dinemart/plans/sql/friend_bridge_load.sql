SELECT * FROM (SELECT user_id, unnest(string_split(friends, ',')) AS friend_id FROM users)
WHERE friend_id <> 'None'
