SELECT country, city, swing, row_number() OVER (PARTITION BY country ORDER BY swing DESC, city) AS position
FROM $city_swings
WHERE year = 2016
