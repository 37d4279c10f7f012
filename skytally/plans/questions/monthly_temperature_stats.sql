SELECT year, month, country, count(*) AS samples,
    avg(value) AS mean, stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
FROM samples
WHERE dataset = 'temperature'
GROUP BY ALL
