-- Uses: opening_period
SELECT * FROM opening_period
