SELECT country, city, year, season, count(*) AS samples, sum(value) AS total, avg(value) AS mean
FROM samples
WHERE dataset = 'temperature' AND hour(local_time) BETWEEN 12 AND 15 AND season > 0
GROUP BY ALL
