SELECT country, season, hour(local_time)::INT AS hour, count(*) AS samples,
    avg(value) AS mean, stddev_pop(value) AS stdev,
    (row_number() OVER (PARTITION BY country, season ORDER BY mean DESC, hour))::INT AS position
FROM samples
WHERE dataset = 'temperature' AND season > 0
GROUP BY country, season, hour
