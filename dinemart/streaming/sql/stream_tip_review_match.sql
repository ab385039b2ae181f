-- Uses: dated_tip, distinct_review
SELECT review_id, user_id, business_id, r.day AS review_day, t.day AS tip_day, text AS tip_text
FROM distinct_review r JOIN dated_tip t USING (user_id, business_id)
WHERE abs(r.day - t.day) <= 1
