SELECT country, city, year, season, local_time, value
FROM samples
WHERE dataset = 'temperature' AND hour(local_time) BETWEEN 12 AND 15 AND season > 0 AND year IN (2016, 2017)
