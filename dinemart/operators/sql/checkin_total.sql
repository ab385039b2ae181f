-- The pieces of each business's check-in lists.
SELECT business_id, sum(len(string_split(date, ',')))::BIGINT AS checkins FROM checkin GROUP BY 1
