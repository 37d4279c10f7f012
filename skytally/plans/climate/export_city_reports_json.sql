SELECT country, city, year, month, (row_number() OVER (PARTITION BY country, city, year ORDER BY month))::INT AS slot,
    count(*) AS samples, avg(value) AS mean, stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
FROM samples
WHERE dataset = 'temperature'
GROUP BY country, city, year, month
