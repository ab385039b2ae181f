-- The businesses that are restaurants.
SELECT * FROM business WHERE contains(lower(categories), 'restaurant')
