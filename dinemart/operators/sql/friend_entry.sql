-- Every trimmed piece of every friend list.
SELECT user_id, trim(raw, ' ') AS friend_id
FROM (SELECT user_id, unnest(string_split(friends, ',')) AS raw FROM users)
