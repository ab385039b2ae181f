-- The readable check-ins, repeats included.
-- Uses: checkin_piece
SELECT business_id, checked_at FROM checkin_piece WHERE checked_at IS NOT NULL
