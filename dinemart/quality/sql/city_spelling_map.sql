SELECT state, city,
       first_value(city) OVER (
           PARTITION BY state, lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g')) ORDER BY listings DESC, city
       ) AS usual_city,
       listings
FROM (SELECT state, city, count(*) AS listings FROM business WHERE trim(city, ' ') <> '' GROUP BY ALL)
