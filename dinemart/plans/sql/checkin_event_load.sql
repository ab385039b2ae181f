-- Uses: checkin_piece
SELECT business_id, checked_at, if(checked_at IS NULL, text, NULL) AS rejected_text FROM checkin_piece
