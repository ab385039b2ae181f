-- Uses: lenient_ambience
SELECT * FROM lenient_ambience
