SELECT dataset AS measure, year, month, country,
    avg(value) AS mean, stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
FROM samples
WHERE dataset IN ('humidity', 'pressure', 'temperature')
GROUP BY ALL
