-- Uses: strict_ambience
SELECT * EXCLUDE (readable) FROM strict_ambience
