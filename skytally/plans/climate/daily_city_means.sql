SELECT country, city, day, count(*) AS samples, sum(value) AS total, avg(value) AS mean
FROM samples
WHERE dataset = 'temperature'
GROUP BY ALL
