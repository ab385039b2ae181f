-- Uses: newest_restaurant
SELECT * FROM newest_restaurant
