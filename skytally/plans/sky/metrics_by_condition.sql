SELECT country, description, count(*) AS samples,
    avg(value) AS mean, stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
FROM (SELECT * FROM readings WHERE dataset = 'temperature')
JOIN cities USING (city)
JOIN (
    SELECT DISTINCT city, utc_hour, text AS description FROM readings WHERE dataset = 'weather_description'
) USING (city, utc_hour)
GROUP BY ALL
